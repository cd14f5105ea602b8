"""Main text of web pages by consensus among the pages of a host.

Each page scores its containers by how much running text they hold. Pages vote with the
winner's path of tags and classes, digits left out; the path with the most votes on a host is
then used to extract all of the host's pages.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?][^>]*>""", re.S)
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title xmp".split())
#: Elements that can't be part of an article's text.
SKIPPED = frozenset("head script style noscript template svg math canvas iframe object nav aside footer header form button select option textarea menu dialog title".split())
#: Elements inside a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that may hold an article.
CONTAINERS = frozenset("article main section div td body center".split())
#: Elements that an end tag of an element further out closes, and that close themselves when repeated.
LOOSE = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
#: Words in a class, id or role that mark what surrounds an article.
AROUND = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist cookie cookies consent disqus "
    "footer form header masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted related replies "
    "respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside those in a name without changing what it means: `site-footer`, `ad-slot`.
BESIDE = frozenset("area bar block bottom box container inner left list main page post posts right section site slot top wrapper".split())
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Parts into which each host's pages are dealt, as one host may have most pages.
SALTS = 64


def is_around(name: str) -> bool:
    """Whether a class, id or role names what surrounds an article.

    All its words must say so: `sidebar` and `site-footer` do, `no-sidebar` and `ad-free` don't.
    """
    words = {w.lower() for w in WORDS.findall(name)}
    return bool(words & AROUND) and words <= AROUND | BESIDE


class Page:
    """Blocks of text of a page with the containers that hold them, and each container's path."""

    def __init__(self, html: str) -> None:
        self.paths: list[str] = [""]
        self.parents: list[int] = [-1]
        self.kinds: list[str] = [""]
        self.blocks: list[tuple[int, str, bool]] = []
        self._read(html)

    def _read(self, html: str) -> None:
        stack: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
        at, end = 0, len(html)
        while at < end:
            m = TOKEN.search(html, at)
            start = m.start() if m else end
            name, inside, skip, link = stack[-1]
            if start > at and not skip:
                self.blocks.append((inside, html[at:start], link))
            if not m:
                break
            at = m.end()
            tag = (m[2] or m[5] or "").lower()
            if not tag:
                continue
            if tag not in INLINE and not skip:
                self.blocks.append((inside, "", False))
            if m[1] or m[4]:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] == tag:
                        del stack[depth:]
                        break
                    if tag in INLINE and stack[depth][0] not in INLINE:
                        break
                continue
            if tag in LOOSE and name in LOOSE[tag]:
                stack.pop()
                _, inside, skip, link = stack[-1]
            if tag in VOID:
                continue
            marks = m[3] or m[6] or ""
            names = [(a.lower(), b or c or d) for a, b, c, d in NAMES.findall(marks)] if "=" in marks else []
            apart = tag not in ("html", "body", "main", "article") and any(is_around(c) for _, value in names for c in value.split())
            skip = skip or tag in SKIPPED or apart or (bool(marks) and bool(HIDDEN.search(marks)))
            if tag in RAW:
                close = re.compile(f"</{tag}", re.I).search(html, at)
                at = close.start() if close else end
            if tag in CONTAINERS and not skip:
                classes = "".join(f".{re.sub(r'[0-9]+', '', c)}" for a, value in names if a == "class" for c in sorted(value.split()))
                self.paths.append(f"{self.paths[inside]}/{tag}{classes}")
                self.parents.append(inside)
                self.kinds.append(tag)
                inside = len(self.paths) - 1
            stack.append((tag, inside, skip, link or tag == "a"))

    def best(self) -> int:
        """The container with the most running text, less what is in links.

        A block counts in full for the container that holds it and half for each one further
        out; an article or main element counts double.
        """
        own = [0.0] * len(self.paths)
        for inside, text, link in self.blocks:
            own[inside] += -len(text) if link else len(text.strip())
        score = own[:]
        for k in range(len(own) - 1, 0, -1):
            score[self.parents[k]] += score[k] / 2
        ranked = [s * (2 if kind in ("article", "main") else 1) for s, kind in zip(score, self.kinds)]
        return max(range(len(ranked)), key=ranked.__getitem__)

    def text(self, path: str | None) -> str:
        """Text in the containers with this path, or in the best one if the page has none."""
        chosen = {k for k, p in enumerate(self.paths) if k and p == path} or {self.best()}
        for k, parent in enumerate(self.parents):
            if parent in chosen:
                chosen.add(k)
        parts = [unescape(t) if "&" in t else t for t in (t or " " for inside, t, _ in self.blocks if inside in chosen)]
        return " ".join("".join(parts).split())


def extract(pages: DataFrame, url: str = "url", html: str = "html", to: str = "text") -> DataFrame:
    """Add the main text of every page; other columns stay.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments
    are left out, character references are decoded, white space is one blank. Null or empty
    html gives the empty text. Pages without a host, and pages that lack their host's winning
    path, use their own best container. Ties between paths go to the first in order.
    """

    def vote(column: pa.Array) -> pa.Array:
        read = (Page(h.as_py() or "") for h in column)
        return pa.array([p.paths[p.best()] for p in read], pa.string())

    def main_text(column: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([Page(h.as_py() or "").text(p.as_py()) for h, p in zip(column, paths)], pa.string())

    host = F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    votes = pages.where(F.length(html) > 0).select(host.alias("_host"), F.arrow_udf(vote, "string")(html).alias("_path"))
    counted = votes.where("_host <> '' and _path <> ''").groupBy("_host", "_path").count()
    winners = counted.groupBy("_host").agg(F.min(F.struct(-F.col("count"), "_path"))["_path"].alias("_path"))
    salt = F.pmod(F.xxhash64(url, F.length(html)), F.lit(SALTS)).cast("int")
    winners = winners.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    found = pages.withColumns({"_host": host, "_salt": salt}).join(winners, ["_host", "_salt"], "left")
    return found.withColumn(to, F.arrow_udf(main_text, "string")(html, "_path")).drop("_host", "_salt", "_path")
