"""Main text of web pages: the article without the site's template around it.

Pages of one host share a template. Every element and every text block gets an occurrence
vector (in which pages of the host it stands, and how often), summed into a fingerprint.
Elements and texts with the same vector form an equivalence class: a text in the class of
the element that holds it is the same on every page, so it belongs to the template. So does
a text that stands equally often on every page, whatever else its element holds: it is in the
class of the page's skeleton. Classes nest as their elements do; what stands in the remaining
slots of the content area, outside navigation, notices, adverts and the like, is the main text.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from courtside.llm.rows import broadcast_if_small
from courtside.session import materialize

#: Comments, elements with raw content, tags, text.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|svg|iframe|select|button)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>=]|=(?!\s*[\"'])|=\s*\"[^\"]*\"|=\s*'[^']*')*)>"
    r"|<[!?/a-zA-Z][^>]*>|[^<]+|<", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

#: Elements that start and end a block of text.
BLOCKS = frozenset((
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul"
).split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that end where any other block starts, and those that end where the next of their kind starts.
LEAVES = HEADINGS | {"p", "hr"}
SIBLINGS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",)}
#: Elements that never hold main text. A form can also wrap the whole page, see `page_blocks`.
APART = frozenset("aside dialog footer head menu nav".split())
#: Names that speak of a layout or a subject, not of the part itself.
OTHER_NAMES = re.compile(r"(?:^|(?<=\s))(?:(?:no|has|with|without)[_-]\S+|social[_-](?:scien|stud|histor|polic|work)\S*)", re.I)
#: Words in class, id or role that mark such parts.
APART_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|menu|modal|"
    r"nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|replies|respond|share|sharing|"
    r"sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
HEADER_NAMES = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?:$|[\s_-])", re.I)


class Block(NamedTuple):
    """A block of text and the path of elements that holds it."""

    path: str
    text: str
    heading: bool
    in_article: bool
    in_form: bool = False


class _Element(NamedTuple):
    name: str
    path: str
    apart: bool
    in_form: bool = False


def _ends_at(stack: list[_Element], name: str, limits: tuple[str, ...] = ()) -> int | None:
    """Where in `stack` the innermost `name` stands, not looking beyond the elements `limits`."""
    for i in range(len(stack) - 1, -1, -1):
        if stack[i].name == name:
            return i
        if stack[i].name in limits:
            return None
    return None


def _set_apart(name: str, names: str, in_article: bool) -> bool:
    if name in ("html", "body", "article", "main"):
        return False
    names = OTHER_NAMES.sub("", names)
    header = not in_article and (name == "header" or bool(HEADER_NAMES.search(names)))
    return name in APART or header or bool(APART_NAMES.search(names))


def page_blocks(page: str) -> list[Block]:
    """The blocks of text outside the parts that their markup sets apart, in page order.

    With an <article> or <main> on the page, only the blocks in it. Forms are left out, but not an article
    inside one, nor a form without which the page has no text: some sites wrap the whole page in a form.
    """
    blocks: list[Block] = []
    stack: list[_Element] = [_Element("", "", False)]
    words: list[str] = []

    def end_block() -> None:
        if words and not stack[-1].apart:
            text = " ".join(html.unescape("".join(words)).split())
            if text:
                article = any(e.name in ("article", "main") for e in stack)
                blocks.append(Block(stack[-1].path, text, stack[-1].name in HEADINGS, article, stack[-1].in_form))
        words.clear()

    for token in TOKEN.finditer(page):
        name, raw = (token[3] or "").lower(), token[0]
        if not name:
            words.append(" " if token[1] or (raw[0] == "<" and len(raw) > 1) else raw)
        elif name not in BLOCKS:
            if name in ("br", "td", "th", "img"):
                words.append(" ")
        elif token[2]:
            end_block()
            at = _ends_at(stack, name)
            if at is not None:
                del stack[at:]
        else:
            end_block()
            if stack[-1].name in LEAVES:
                stack.pop()
            at = _ends_at(stack, name, SIBLINGS[name]) if name in SIBLINGS else None
            if at is not None:
                del stack[at:]
            names = " ".join(a.strip("\"'") for a in ATTRIBUTE.findall(token[4])) if token[4] else ""
            in_article = any(e.name in ("article", "main") for e in stack)
            stack.append(_Element(name, f"{stack[-1].path}>{name}.{names}",
                                  stack[-1].apart or _set_apart(name, names, in_article),
                                  name == "form" or (stack[-1].in_form and name not in ("article", "main"))))
    end_block()
    blocks = [b for b in blocks if not b.in_form] or blocks
    return [b for b in blocks if b.in_article] or blocks


def _number(*parts: str) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(),
                          "little", signed=True)


#: Paths that stand for the skeleton of pages with and without an <article> or <main>, and for a page's whole text.
ARTICLE, BODY, WHOLE = (_number(name) for name in ("article", "body", "whole"))


def _on_page(blocks: list[Block]) -> tuple[int, list[int]]:
    """The page's skeleton, and for each block a hash of its text and how often that stands on the page."""
    times = Counter(b.text for b in blocks)
    skeleton = ARTICLE if blocks and blocks[0].in_article else BODY
    return skeleton, [_number(str(skeleton), str(times[b.text]), b.text) for b in blocks]


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each host, element path and text in it: in how many pages, and their vector's fingerprint.

    Skeletons count as elements that hold all texts of their page.
    """
    for batch in batches:
        seen: dict[tuple[str, int, int], list[int]] = {}
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            counts: dict[tuple[int, int], int] = {}
            blocks = page_blocks(page)
            for block in blocks:
                if not block.heading:
                    path = _number(block.path)
                    for token in ((path, 0), (path, _number(block.path, block.text))):
                        counts[token] = counts.get(token, 0) + 1
            if blocks:
                skeleton, texts = _on_page(blocks)
                counts |= {(skeleton, token): 1 for token in (0, *texts)}
                counts[WHOLE, _number(*(b.text for b in blocks))] = 1
            content = _number(page)
            for token, n in counts.items():
                entry = seen.setdefault((host, *token), [0, 0])
                entry[0] += 1
                entry[1] = (entry[1] + hash((content, n))) & (2**62 - 1)
        rows = [(*key, *value) for key, value in seen.items()]
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [pa.string(), *[pa.int64()] * 4], strict=True)],
            names=["host", "path", "token", "pages", "vector"])


def site_templates(pages: DataFrame, min_pages: int = 10, min_site: int = 3) -> DataFrame:
    """`host` and `template`: the hashes of texts that stand in their element, or equally often, on every page of the host.

    An element counts when it occurs in at least `min_pages` pages, and the host has as many
    different texts. For whole pages `min_site` is enough: on fewer, a template can't be told
    from copies of one story.
    """
    seen = pages.select("host", "html").mapInArrow(
        _occurrences, "host string, path long, token long, pages long, vector long")
    # 2**62 wraps: sums of many partial fingerprints stay within a long
    wrapped = F.sum(F.col("vector").cast("decimal(38,0)")) % F.lit(2**62).cast("decimal(38,0)")
    tokens = seen.groupBy("host", "path", "token").agg(F.sum("pages").alias("pages"), wrapped.alias("vector"))
    whole, least = F.col("path") == WHOLE, F.when(F.col("path").isin(ARTICLE, BODY), min_site).otherwise(min_pages)
    tokens = materialize(tokens.filter(whole | (F.col("pages") >= least)), "site-texts")
    contents = tokens.filter(whole).groupBy("host").agg(F.count(F.lit(1)).alias("contents"))
    elements = tokens.filter("token = 0").join(contents, "host").filter(F.col("contents") >= least)
    constant = tokens.filter("token != 0").join(elements.select("host", "path", "vector"), ["host", "path", "vector"])
    return constant.groupBy("host").agg(F.sort_array(F.collect_set("token")).alias("template"))


@F.arrow_udf(StringType())
def _main_text(page: pa.Array, template: pa.Array) -> pa.Array:
    texts = []
    for body, constant in zip(page.to_pylist(), template.to_pylist(), strict=True):
        blocks, dropped = page_blocks(body), set(constant or ())
        if dropped:
            blocks = [b for b, token in zip(blocks, _on_page(blocks)[1], strict=True)
                      if token not in dropped and (b.heading or _number(b.path, b.text) not in dropped)]
        texts.append("\n".join(b.text for b in blocks))
    return pa.array(texts, pa.string())


def extract_main_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """One row per row of `pages`: `page` (its columns as a struct) and `text`, the main text.

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined by line breaks in page order. Null and empty pages give an empty text; pages
    without a url share no template.
    """
    rows = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"),
        F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^\w+://([^/?#]+)", 1)).alias("host"),
        F.coalesce(F.col(page), F.lit("")).alias("html"))
    templates = materialize(site_templates(rows.filter("host != ''")), "site-templates")
    return rows.join(broadcast_if_small(templates, 50_000), "host", "left").select("page", _main_text("html", "template").alias("text"))
