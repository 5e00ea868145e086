"""Deduplicate lines across documents using an LSM-style index of sorted runs. No Python runs on executors.

A run stores sorted line hashes, each with its document count and largest document id. Each new batch is merge
anti-joined against the existing runs to skip entries that cannot affect the result, and the rest are written as a
level 0 run. When a level is full, its runs are compacted into a single run at the next level.
"""

import string
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    btrim,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    length,
    lit,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
    zeroifnull,
)

from tierflow.llm import corpus
from tierflow.llm.corpus import ROW_KEY
from tierflow.llm.words import WHITE_SPACE
from tierflow.operators.joins import join_lookup
from tierflow.sources.folders import Folder
from tierflow.sources.workspace import ScratchFolder, materialize_as_table, measure

_RUN_SCHEMA = "line_hash binary, n_documents bigint, keeper bigint"


@dataclass(frozen=True)
class LineDedupRule:
    """Deduplicate lines whose key has at least `min_chars` code points and is in at least `min_documents` documents.

    The key is the line with surrounding whitespace trimmed and A-Z lowercased. The document with the largest id keeps
    all its lines with that key; they are dropped from every other document.
    """

    min_chars: int = 20
    min_documents: int = 3

    def hash_lines(self, docs: DataFrame) -> DataFrame:
        """Return the ROW_KEY, `position` and 128-bit `line_hash` of each line whose key meets `min_chars`."""
        lines = corpus.with_row_key(docs).select(
            *ROW_KEY, posexplode(split("text", "\n")).alias("position", "line")
        )
        # Wrap the trim in a generator so that Spark evaluates it once instead of once per reference.
        trimmed_line = explode(array(btrim("line", lit(WHITE_SPACE.decode())))).alias(
            "line"
        )
        return (
            lines.select(*ROW_KEY, "position", trimmed_line)
            .filter(length("line") >= self.min_chars)
            .select(
                *ROW_KEY,
                "position",
                _hash_line_key(_lower_ascii(col("line"))).alias("line_hash"),
            )
        )


@dataclass(frozen=True)
class IndexRun:
    """The index entries for batches `first` through `last`, stored as one sorted file per bucket."""

    first: int
    last: int
    level: int
    buckets: int

    @property
    def name(self) -> str:
        """The run's directory name."""
        return f"run-{self.first}-{self.last}-{self.level}-{self.buckets}"


class LineIndex:
    """An incremental, single-writer line index stored in a directory. It must always be opened with the same rule.

    Each document must appear in only one batch. Runs are bucketed tables, so joining a batch does not shuffle them.
    A level is compacted once it has `fanout` runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: LineDedupRule = LineDedupRule(),
        fanout: int = 3,
    ):
        if fanout < 2:
            raise ValueError("a level must hold at least two runs")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._rule = rule
        self._fanout = fanout

    def runs(self) -> list[IndexRun]:
        """Return the committed runs that have not been superseded by compaction, oldest first."""
        names = [path.partition("/")[0] for path in self._folder.find("run-*/_SUCCESS")]
        committed_runs = [IndexRun(*map(int, name.split("-")[1:])) for name in names]
        active_runs = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.last)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, docs: DataFrame, batch_number: int) -> None:
        """Index a batch of documents. Batch numbers must increase; a replayed batch is ignored."""
        self.add_lines(self._rule.hash_lines(docs), batch_number)

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate lines from already indexed documents, based on all batches added so far."""
        drop_positions = self.lines_to_drop(self._rule.hash_lines(docs))
        return corpus.restore_docs_with_text(
            _remove_lines(docs, drop_positions), col("text")
        )

    def add_lines(self, lines: DataFrame, batch_number: int) -> None:
        """Index a batch of already hashed lines. See `add`."""
        runs = self.runs()
        if runs and batch_number <= runs[-1].last:
            return
        entries = lines.groupBy("line_hash").agg(
            count_distinct("row_id").alias("n_documents"),
            F.max("row_id").alias("keeper"),
        )
        for run in runs:
            known_duplicates = (
                self._read(run)
                .filter(col("n_documents") >= self._rule.min_documents)
                .hint("merge")
            )
            is_redundant = (entries["line_hash"] == known_duplicates["line_hash"]) & (
                entries["keeper"] <= known_duplicates["keeper"]
            )
            entries = entries.join(known_duplicates, is_redundant, "left_anti")
        n_buckets = (
            runs[0].buckets
            if runs
            else int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        )
        runs.append(
            self._write(entries, IndexRun(batch_number, batch_number, 0, n_buckets))
        )

        while (
            len(to_compact := runs[-self._fanout :]) == self._fanout
            and to_compact[0].level <= to_compact[-1].level
        ):
            compacted = IndexRun(
                to_compact[0].first,
                to_compact[-1].last,
                to_compact[-1].level + 1,
                n_buckets,
            )
            runs[-self._fanout :] = [self._write(self._merged(to_compact), compacted)]

    def lines_to_drop(self, lines: DataFrame) -> DataFrame:
        """Return the ROW_KEY and the `positions` to drop for each document with duplicates in the hashed `lines`."""
        duplicates = self._merged(self.runs()).filter(
            col("n_documents") >= self._rule.min_documents
        )
        joined_lines = join_lookup(
            lines, measure(duplicates.select("line_hash", "keeper")), ["line_hash"]
        )
        dropped_lines = joined_lines.filter(col("row_id") < col("keeper"))
        return materialize_as_table(
            dropped_lines.groupBy(*ROW_KEY).agg(
                collect_set("position").alias("positions")
            )
        )

    def _merged(self, runs: Sequence[IndexRun]) -> DataFrame:
        tables = [self._read(run) for run in runs] or [
            self._spark.read.load([], "parquet", _RUN_SCHEMA)
        ]
        # Spark 4.1 plans a union of bucketed tables per bucket, but only runs it that way if they are not bare scans.
        tables = [table.filter(col("n_documents") > 0) for table in tables]
        aggregates = F.sum("n_documents").alias("n_documents"), F.max("keeper").alias(
            "keeper"
        )
        return reduce(DataFrame.union, tables).groupBy("line_hash").agg(*aggregates)

    def _write(self, entries: DataFrame, run: IndexRun) -> IndexRun:
        staging_dir = f"draft-{uuid.uuid4().hex}"
        writer = entries.repartition(run.buckets, "line_hash").write.bucketBy(
            run.buckets, "line_hash"
        )
        with self._table_name() as name:
            writer.sortBy("line_hash").saveAsTable(
                name, "parquet", path=self._folder.uri(staging_dir)
            )
        if not (
            self._folder.rename(staging_dir, run.name)
            and self._folder.exists(f"{run.name}/_SUCCESS")
        ):
            raise OSError(f"could not publish {self._folder.uri(run.name)}")
        return run

    def _read(self, run: IndexRun) -> DataFrame:
        bucket_spec = (
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS"
        )
        with self._table_name() as name:
            statement = f"CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION {{path}}"
            self._spark.sql(statement, path=self._folder.uri(run.name))
            return self._spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only tracks bucketing through its catalog. Dropping an external table leaves its files in place.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")


def dedup_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule(), n_batches: int = 4
) -> DataFrame:
    """Deduplicate lines in a corpus, returning each row's doc_id, n_lines, n_dropped, cleaned `text` and `document`.

    The corpus is loaded into a temporary index in `n_batches` id ranges, highest first, so that the document keeping
    each line is determined as early as possible. The number of batches does not affect the result.

    Null or empty text counts as one empty line, and long texts are not truncated. Rows with the same id count as one
    document, as do all rows with a null id, which sorts lowest. Other columns are preserved in `document`, and empty
    input produces empty output.
    """
    with ScratchFolder(docs.sparkSession) as scratch:
        index = LineIndex(docs.sparkSession, scratch.new_path(), rule)
        lines = scratch.table(rule.hash_lines(docs))
        for batch_number, batch in enumerate(_split_by_descending_id(lines, n_batches)):
            index.add_lines(batch, batch_number)
        return _remove_lines(docs, index.lines_to_drop(lines))


def drop_shared_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Replace each text with its `dedup_lines` result, preserving all rows and columns."""
    return corpus.restore_docs_with_text(dedup_lines(docs, rule), col("text"))


def _split_by_descending_id(lines: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split lines into at most `n_batches` id ranges with roughly equal row counts, highest ids first."""
    row_id = col("row_id")
    quantiles = (
        lines.agg(
            percentile_approx(row_id, [i / n_batches for i in range(n_batches)])
        ).first()[0]
        or []
    )
    boundaries = sorted({-(2**63), *quantiles[1:], 2**63}, reverse=True)
    return [
        lines.filter(row_id.between(lower, upper - 1))
        for upper, lower in pairwise(boundaries)
    ]


def _remove_lines(docs: DataFrame, drop_positions: DataFrame) -> DataFrame:
    rows = corpus.join_row_results(corpus.with_row_key(docs), drop_positions)
    lines = col("lines")
    positions = col("positions")
    remaining_lines = transform(
        array_except(sequence(lit(0), size(lines) - 1), positions), lambda i: lines[i]
    )
    return rows.withColumn("lines", split("text", "\n")).select(
        "doc_id",
        size(lines).cast("long").alias("n_lines"),
        zeroifnull(array_size(positions)).cast("long").alias("n_dropped"),
        when(positions.isNull(), col("text"))
        .otherwise(concat_ws("\n", remaining_lines))
        .alias("text"),
        "document",
    )


def _lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. All-ASCII text uses `lower`, which is equivalent there and much faster than `translate`."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), F.lower(text)).otherwise(translated)


def _hash_line_key(key: Column) -> Column:
    return unhex(substring(sha2(key, 256), 1, 32))
