"""Generate synthetic web pages in varied layouts, each paired with its expected article text."""

from random import Random

from tests.llm.corpora import random_text


class SiteLayout:
    """A randomly generated site layout. Unlabelled layouts have no semantic elements or descriptive class names."""

    def __init__(self, seed: int, labelled: bool):
        self._random = Random(seed)
        self._labelled = labelled
        self._classes: dict[str, str] = {}
        self._blocks: list[str] = []

    def page(self) -> tuple[str, str]:
        """Return the page HTML and its expected article text, one block per line."""
        choice = self._random.choice
        headline = self._words(3, 9)
        heading = (
            self._block(choice(["h1", "h1", "h2"]), headline)
            if choice([True, True, True, False])
            else ""
        )
        body = self._body()
        if choice([True, False]):
            body = self._box("div", "content", body)
        inner_comments, outer_comments = choice(
            [
                (self._comments(), ""),
                ("", self._comments()),
                ("", self._comments()),
                ("", ""),
            ]
        )
        article = self._box(
            "article",
            "post",
            heading + body + self._maybe(self._menu("share")) + inner_comments,
        )
        columns = [
            self._box("main", "main", article + outer_comments),
            self._maybe(self._sidebar()),
        ]
        self._random.shuffle(columns)
        content = choice(
            [
                "{}{}",
                "<div>{}{}</div>",
                "<table><tr><td>{}</td><td>{}</td></tr></table>",
            ]
        ).format(*columns)
        header = self._box(
            "header",
            "header",
            f"<a href=/>{self._words(1, 2)}</a><p>{self._words(3, 7)}</p>",
        )
        footer = self._box(
            "footer",
            "footer",
            f"<p>&copy; {self._words(5, 40)}</p>{self._menu('links')}",
        )
        parts = [
            self._maybe(self._notice()),
            header,
            self._menu("menu"),
            content,
            footer,
        ]
        return (
            f"<title>{headline} | Site</title><body>{''.join(parts)}</body>",
            "\n".join(self._blocks),
        )

    def _body(self) -> str:
        choice, parts = self._random.choice, []
        paragraph_tag = choice(["p", "p", "p", "div"])
        for _ in range(choice([1, 2, 3, 5, 8, 20])):
            block_type = (
                choice(["heading", "list", "quote", "advert", *[""] * 10])
                if parts
                else ""
            )
            if block_type == "heading":
                parts.append(self._block("h2", self._words(2, 6)))
            elif block_type == "list":
                parts.append(
                    f"<ul>{''.join(self._block('li', self._words(2, 12)) for _ in range(3))}</ul>"
                )
            elif block_type == "quote":
                parts.append(
                    f"<blockquote>{self._block('p', self._words(8, 30))}</blockquote>"
                )
            elif block_type == "advert":
                parts.append(
                    self._box(
                        "div",
                        "ad",
                        f"<a href=//ads><img src=x>{self._words(3, 10)}</a>",
                    )
                )
            parts.append(self._block(paragraph_tag, f"{self._words(15, 110)}."))
        return "".join(parts)

    def _comments(self) -> str:
        tag = self._random.choice(["div", "div", "li"])
        template = self._random.choice(
            [
                "<div><a href=/u>{name}</a> <time>2 May</time></div><p>{text}</p>",
                "<b>{name}</b><p>{text}</p><a href=#r>{action}</a>",
                "<span>{name}</span><p>{text}</p>",
                "<p>{text}</p><div><a href=/u>{name}</a> 10:42</div>",
                "<h4><a href=/u>{name}</a></h4><div><p>{text}</p></div>",
                "<p><a href=/u>{name}</a>: {text}</p>",
            ]
        )
        entries = "".join(
            self._box(
                tag,
                "comment",
                template.format(
                    name=self._words(1, 2), text=self._words(8, 90), action="Reply"
                ),
            )
            for _ in range(self._random.choice([1, 2, 3, 6, 15]))
        )
        comments = f"<ol>{entries}</ol>" if tag == "li" else entries
        reply_form = self._maybe(
            "<form><textarea></textarea><button>Send</button></form>"
        )
        return self._box(
            "section",
            "comments",
            self._maybe(f"<h3>{self._words(1, 2)}</h3>") + comments + reply_form,
        )

    def _sidebar(self) -> str:
        teasers = "".join(
            self._box(
                "div",
                "teaser",
                f"<h3><a href=/t>{self._words(3, 8)}</a></h3><p>{self._words(10, 45)}</p>",
            )
            for _ in range(self._random.choice([0, 2, 5]))
        )
        about = self._maybe(f"<h3>{self._words(1, 2)}</h3><p>{self._words(15, 60)}</p>")
        return self._box("aside", "sidebar", about + teasers + self._menu("links"))

    def _notice(self) -> str:
        accept_button = self._random.choice(["<button>OK</button>", "<a href=#>OK</a>"])
        return self._box(
            "div", "cookie-notice", f"<p>{self._words(15, 50)}</p>{accept_button}"
        )

    def _menu(self, css_class: str) -> str:
        links = "".join(
            f"<li><a href=/{i}>{self._words(1, 3)}</a>"
            for i in range(self._random.randint(3, 9))
        )
        return self._box("nav", css_class, f"<ul>{links}</ul>")

    def _box(self, tag: str, css_class: str, content: str) -> str:
        if not self._labelled:
            tag = "li" if tag == "li" else "div"
            css_class = self._classes.setdefault(css_class, f"x{len(self._classes)}")
        return f"<{tag} class={css_class}>{content}</{tag}>"

    def _block(self, tag: str, text: str) -> str:
        self._blocks.append(text)
        words = text.split()
        if len(words) > 12 and self._random.random() < 0.3:
            index = self._random.randrange(len(words))
            words[index] = f"<a href=/more>{words[index]}</a>"
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _maybe(self, html: str) -> str:
        return self._random.choice([html, ""])

    def _words(self, min_words: int, max_words: int) -> str:
        return random_text(
            self._random.randrange(2**30), self._random.randint(min_words, max_words)
        )
