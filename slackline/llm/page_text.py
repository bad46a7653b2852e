"""Main text of web pages, with wrappers inferred from pages of the same host.

Pages of one host come from a few templates.  Their token streams are aligned
one after another into a wrapper, a union-free expression of tags and texts:
where tags differ, the extra tokens become an optional group; where a run of
tokens repeats, it becomes a repeated group; where texts differ, they become a
slot.  Texts that stay the same on all aligned pages belong to the template.

A page's main text is what its article holds, without regions whose tags or
names mark them as menus, adverts, notices, forms or comments, and without the
wrapper's fixed texts at their places.  A region that holds the article is never
left out, whatever its name, and a heading over varying text stays.

Wrappers come from about ``SAMPLE`` pages of each host, chosen by a hash, so a
host that holds a third of all pages costs no more than others.  Every page is
then read whole.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Callable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slackline.llm.text import by_bytes
from slackline.session import scratch_path

SAMPLE = 24
MIN_PAGES = 6  # a text must be the same on so many different pages to belong to the template

# A head ends at its end tag or at the body.  One with neither stays, as its texts are hidden elsewhere.
_HEAD = re.compile(
    r"<head\b[^>]*+>(?>[^<]++|<!--.*?-->|<(script|style|noscript|template|title)\b[^>]*+>.*?</\1\s*>|<)*?(?:</head\s*>|(?=<body\b))",
    re.S | re.I,
)
# Only comments, scripts and styles without an end reach to the end of the page; of others the tag alone is hidden.
_HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(noscript|template|title|svg|iframe|textarea)\b[^>]*+>(?:.*?</\2\s*>)?"
    r"|<(select|button)\b[^>]*+>(?:(?:[^<]++|<(?!/?\3\b))*+</\3\s*>)?"
    r"|<[!?][^>]*+>",
    re.S | re.I,
)
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^'">])*+)>""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_MAIN = frozenset(("article", "main"))
_ITEMS = frozenset("li dt dd tr td th option".split())
_HEADING_ENDS = frozenset("/h1 /h2 /h3 /h4 /h5 /h6".split())
_ASIDES = frozenset("nav footer aside menu dialog".split())
_OTHER_TAGS = _ASIDES | {"form"}
# Names such as "no-comments" or "has-sidebar" tell of another element.
_STATES = re.compile(r"\b(?:no|has|with|without|hide|show)[-_]+[a-z]+")
_DIGITS = str.maketrans("", "", "0123456789")  # numbers in names differ from page to page
_COMMENT_NAMES = frozenset("comment comments reply replies respond disqus discussion".split())
_OTHER_NAMES = _COMMENT_NAMES | frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner cookie cookies consent gdpr notice popup "
    "modal nav navigation navbar menu breadcrumb breadcrumbs sidebar widget footer share sharing social related recommended "
    "newsletter subscribe signup login search disclaimer toolbar "
    "pagination pager complementary contentinfo".split()
)

Token = tuple[str, str]  # a tag with its names and no text, or an empty tag and a text


def page_tokens(page: str) -> list[Token]:
    """The tags and texts of a page, without what a reader never sees.

    Inline tags without names are left out, so that a text is a whole block's.
    """
    found, at = [], 0
    page = _HIDDEN.sub(" ", _HEAD.sub(" ", page, count=1))
    for m in _TAG.finditer(page):
        if m.start() > at:
            found.append(("", page[at : m.start()]))
        names = " ".join(n.strip("\"'") for n in _NAMES.findall(m[3])).lower().translate(_DIGITS) if m[3] else ""
        at = m.end()
        if names or m[2].lower() not in _INLINE:
            found.append((f"{m[1]}{m[2].lower()} {names}".strip(), ""))
    if at < len(page):
        found.append(("", page[at:]))
    blocks: list[Token] = []
    for tag, text in found:
        if not tag and blocks and not blocks[-1][0]:
            blocks[-1] = ("", blocks[-1][1] + text)
        else:
            blocks.append((tag, text))
    return blocks


def fold_repeats(tags: list[str], longest: int = 8) -> list[tuple[str, list[int]]]:
    """Collapse runs that repeat at once: each token left has the places it stands for."""
    folded = [(t, [k]) for k, t in enumerate(tags)]
    for size in range(1, longest + 1):
        out: list[tuple[str, list[int]]] = []
        at = 0
        while at < len(folded):
            group = [t for t, _ in folded[at : at + size]]
            if len(out) >= size and len(group) == size and [t for t, _ in out[-size:]] == group:
                for k in range(size):
                    out[k - size][1].extend(folded[at + k][1])
                at += size
            else:
                out.append((folded[at][0], list(folded[at][1])))
                at += 1
        folded = out
    return folded


def layout(tokens: list[Token]) -> tuple[list[int], list[int]]:
    """For every token the place of its element, and for opening tags where the element ends.

    A place is a checksum of the open elements with their names.  Elements
    without an end tag end with the one around them, a paragraph at the next
    block, and an item at the next item.
    """
    ends, places = [len(tokens)] * len(tokens), [0] * len(tokens)
    path: list[tuple[str, int, int]] = []
    count: dict[str, int] = {}

    def close(at: int) -> str:
        name, start, _ = path.pop()
        ends[start] = at
        count[name] -= 1
        return name

    for k, (tag, _) in enumerate(tokens):
        name = tag.partition(" ")[0]
        if name.startswith("/"):
            if count.get(name[1:]):
                while path[-1][0] != name[1:]:
                    close(k)
                close(k + 1)
        elif tag and name not in _VOID:
            if path and (path[-1][0] == name in _ITEMS or (path[-1][0] == "p" and name not in _INLINE)):
                close(k)
            path.append((name, k, zlib.crc32(tag.encode(), path[-1][2] if path else 0)))
            count[name] = count.get(name, 0) + 1
        places[k] = path[-1][2] if path else 0
    return ends, places


def infer_wrapper(pages: list[str]) -> list[dict]:
    """Align pages into a wrapper: items with ``tag``, ``place``, ``texts``, ``seen`` pages, ``optional``, ``repeated``.

    ``texts`` are those that an item has had on every page; a slot has none.
    Texts are aligned only with texts at the same place.
    """
    wrapper: list[dict] = []
    for number, page in enumerate(pages):
        tokens = [(tag, text) for tag, text in page_tokens(page) if tag or _clean(text)]
        _, spots = layout(tokens)
        items = [
            {
                "tag": tokens[places[0]][0],
                "key": key,
                "place": spots[places[0]],
                "texts": set() if tokens[places[0]][0] else {_clean(tokens[k][1]) for k in places},
                "seen": 1,
                "optional": number > 0,
                "repeated": len(places) > 1,
            }
            for key, places in fold_repeats([tag or f"text {spot}" for (tag, _), spot in zip(tokens, spots)])
        ]
        if not number:
            wrapper = items
            continue
        merged: list[dict] = []
        for step, a, b, c, d in SequenceMatcher(None, [x["key"] for x in wrapper], [x["key"] for x in items], False).get_opcodes():
            if step == "equal":
                for old, new in zip(wrapper[a:b], items[c:d]):
                    merged.append({**old, "texts": old["texts"] & new["texts"], "seen": old["seen"] + 1, "repeated": old["repeated"] or new["repeated"]})
            else:
                merged += [{**x, "optional": True} for x in wrapper[a:b]] + items[c:d]
        wrapper = merged
    return wrapper


def fixed_texts(wrapper: list[dict]) -> list[tuple[int, str]]:
    """Place and text of the template's own texts: the same wherever the item occurred, on ``MIN_PAGES`` pages at least.

    A heading over a text that differs from page to page belongs to that text,
    however often it is the same ("Introduction").
    """
    fixed, follows_slot, heading = set(), False, False
    for item in reversed(wrapper):
        if item["tag"]:
            heading = item["tag"].partition(" ")[0] in _HEADING_ENDS
            continue
        same = item["seen"] >= MIN_PAGES and item["texts"]
        if same and not (heading and follows_slot):
            fixed.update((item["place"], text) for text in item["texts"])
        if not heading:
            follows_slot = not same
    return sorted(fixed)


def _clean(text: str) -> str:
    return " ".join(html.unescape(text).split())


def _named(tag: str, words: frozenset[str]) -> bool:
    name, _, names = tag.partition(" ")
    return bool(names) and name not in ("body", "html", "main") and not words.isdisjoint(re.split(r"[^a-z]+", _STATES.sub(" ", names)))


def _is_other(tag: str, inside_main: bool) -> bool:
    name = tag.partition(" ")[0]
    return name in _OTHER_TAGS or (name == "header" and not inside_main) or _named(tag, _OTHER_NAMES)


def _article_holder(tokens: list[Token], ends: list[int]) -> tuple[bool, Callable[[int], bool]]:
    """Whether the page marks its article, and a test whether the element at a place holds it, whatever its name says.

    It does if the page's first article (else its first main heading) lies in
    it together with at least half of the text; without either, if nine tenths do.
    Articles among comments or beside the content don't count.
    """
    lead = {"article": None, "main": None, "h1": None}
    sizes, hidden = [0], 0
    for k, (tag, text) in enumerate(tokens):
        name = tag.partition(" ")[0]
        if name in _ASIDES or (tag and not name.startswith("/") and _named(tag, _COMMENT_NAMES)):
            hidden = max(hidden, ends[k])
        elif name in lead and lead[name] is None and k >= hidden:
            lead[name] = k
        sizes.append(sizes[-1] + (0 if k < hidden else len(text.strip())))
    first = next((k for k in lead.values() if k is not None), None)

    def holds(at: int) -> bool:
        own = sizes[ends[at]] - sizes[at]
        return 10 * own >= 9 * sizes[-1] if first is None else at <= first < ends[at] and 2 * own >= sizes[-1]

    return (lead["article"], lead["main"]) != (None, None), holds


def main_text(page: str, fixed: frozenset[tuple[int, str]] = frozenset()) -> str:
    """The article of a page: decoded blocks with single spaces, joined by a space.

    ``fixed`` are the template's texts with their places.
    """
    tokens = page_tokens(page)
    ends, places = layout(tokens)
    has_main, holds_article = _article_holder(tokens, ends)
    parts, main_end, skip_end = [], 0, 0
    for k, (tag, text) in enumerate(tokens):
        if k < skip_end:
            continue
        inside = k < main_end
        if not tag:
            if (inside or not has_main) and not (fixed and (places[k], _clean(text)) in fixed):
                parts.append(text)
            continue
        name = tag.partition(" ")[0]
        if not name.startswith("/") and name not in _VOID:
            if _is_other(tag, inside) and not holds_article(k):
                skip_end = ends[k]
            elif name in _MAIN:
                main_end = max(main_end, ends[k])
        if name.lstrip("/") not in _INLINE:
            parts.append(" ")
    return _clean("".join(parts))


@lru_cache(maxsize=256)
def _parsed(fixed: str | None) -> frozenset[tuple[int, str]]:
    return frozenset((place, text) for place, text in json.loads(fixed)) if fixed else frozenset()


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and its template's ``fixed`` texts, from a hashed sample of different pages of each host."""
    spark = pages.sparkSession
    path = scratch_path(spark, "host-sizes")
    pages.groupBy("host").agg(F.count_distinct(F.xxhash64("html")).alias("count")).write.parquet(path)
    share = F.pmod(F.xxhash64("html"), F.lit(1 << 30)) * F.col("count") < SAMPLE * (1 << 30)
    sample = pages.join(spark.read.parquet(path), "host").where(share).select("host", "html")

    def infer(rows: pd.DataFrame) -> pd.DataFrame:
        different = sorted(set(rows["html"]))[: 2 * SAMPLE]
        fixed = fixed_texts(infer_wrapper(different)) if len(different) >= MIN_PAGES else []
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "fixed": [json.dumps(fixed)]})

    return sample.dropDuplicates(["host", "html"]).groupBy("host").applyInPandas(infer, "host string, fixed string")


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``page_id``, ``url``, ``html``, as ``text`` with its length ``n_chars``.

    Null pages count as empty and give an empty text.  Pages without a host in
    their address are taken as one host.
    """
    spark = pages.sparkSession
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", host.alias("host"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    path = scratch_path(spark, "host-wrappers")
    host_wrappers(rows.select("host", "html")).write.parquet(path)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "html"):
            texts = [main_text(h, _parsed(f)) for h, f in zip(batch["html"].to_pylist(), batch["fixed"].to_pylist())]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"]
            )

    kind = rows.schema["page_id"].dataType.simpleString()
    # read from files, so Spark broadcasts the wrappers only if they are small
    known = rows.join(spark.read.parquet(path), "host", "left")
    return known.select("page_id", "url", "html", "fixed").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return extract_pages(spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet"))
