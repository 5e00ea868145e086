"""CLI commands. Function parameters become command-line options, and any returned DataFrame is displayed."""

from tierflow.commands import exports, pipeline, streams, tables

COMMANDS = (*pipeline.COMMANDS, *exports.COMMANDS, *streams.COMMANDS, *tables.COMMANDS)
