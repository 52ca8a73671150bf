"""Main text of web pages, with wrappers learned from the pages of each host.

Pages of a host come from few templates. Aligning their structures one after the other gives a wrapper, a regular
expression without alternatives: fields in page order, each under its tag path, where some are optional, some repeat,
and a text is either fixed or a slot for page content. Text that the template fixes is not part of any article.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetload.llm.tables import staged, whole_groups
from fleetload.session import ship_package

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^>"'])*+)>|<[/!?a-zA-Z][^>]*+>?""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""\bhidden\b|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
#: Elements that start and end a block of text; all others stay within one.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre section "
    "select summary table tbody td tfoot th thead title tr ul".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup; it ends only with their own end tag.
_RAW = frozenset("script style textarea title noscript iframe template xmp".split())
#: Elements that never belong to an article.
_APART = frozenset("head nav aside footer form button select dialog menu svg canvas object audio video".split())
#: Words in class names, ids and roles of parts that never belong to an article.
_APART_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer login masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related "
    "replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
_MAIN = frozenset(("article", "main"))
_WORD = re.compile(r"[a-z]+")
#: A text is fixed by the template if at least this many pages, and most pages of the host, have it at its place, and
#: no page another. Copies of a page count once.
_LEAST_PAGES = 3


@dataclass
class Block:
    """A block of text with its tag path; ``main``: inside an article or main element, ``apart``: never content."""

    path: str
    text: str
    main: bool
    apart: bool


def page_blocks(page: str | None) -> list[Block]:
    """The visible blocks of a page in order, however broken its markup is."""
    page = page or ""
    blocks: list[Block] = []
    stack: list[tuple[str, str, bool, bool]] = []  # tag, path, main, apart
    held: list[str] = []
    at = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            _, path, main, apart = stack[-1] if stack else ("", "", False, False)
            blocks.append(Block(path, text, main, apart))

    while True:
        found = _TOKEN.search(page, at)
        held.append(page[at : found.start() if found else len(page)])
        if not found:
            break
        at = found.end()
        end, tag, rest = found[1], (found[2] or "").lower(), found[3] or ""
        if not tag:
            continue
        if end:
            if tag in _BLOCKS:
                close()
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    if tag not in _BLOCKS and any(x[0] in _BLOCKS for x in stack[i + 1 :]):
                        break  # an inline end tag does not close blocks
                    if tag not in _BLOCKS and stack[i][3] != (stack[i - 1][3] if i else False):
                        close()
                    del stack[i:]
                    break
            continue
        if tag in _RAW:
            stop = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(page, at)
            at = stop.end() if stop else len(page)
            continue
        if tag == "br":
            held.append(" ")
        if tag in _BLOCKS:
            close()
            if stack and stack[-1][0] in ("p", tag if tag in ("li", "tr", "td", "th", "dt", "dd", "option") else "p"):
                stack.pop()  # these end without an end tag
        if tag in _VOID or rest.endswith("/") and tag not in _BLOCKS:
            continue
        _, path, main, apart = stack[-1] if stack else ("", "", False, False)
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(rest)).lower()
        own_apart = tag in _APART or tag == "header" and not main or bool(_HIDDEN.search(rest)) or (
            tag not in ("html", "body", *_MAIN) and not _APART_NAMES.isdisjoint(_WORD.findall(names)))
        if tag in _MAIN and not own_apart and not any(x[2] for x in stack):
            main, apart = True, apart and any(x[3] and x[0] not in _APART for x in stack)
        if own_apart and not apart and tag not in _BLOCKS:
            close()
        if tag in _BLOCKS or own_apart:
            stack.append((tag, f"{path}/{tag}{'.' + names if names else ''}", main, apart or own_apart))
    close()
    return blocks


#: Tag path, fixed text or None for a slot, pages that have it, and whether it repeats.
Field = list


def page_fields(blocks: list[Block]) -> list[Field]:
    """The structure of one page: neighbouring runs of fields under equal paths count as one repeated run."""
    fields = [[x.path, x.text, 1, False] for x in blocks if not x.apart and not x.main]
    for size in (1, 2, 3):
        i = 0
        while i + 2 * size <= len(fields):
            one, two = fields[i : i + size], fields[i + size : i + 2 * size]
            if [x[0] for x in one] == [x[0] for x in two]:
                for x, y in zip(one, two, strict=True):
                    x[1], x[3] = x[1] if x[1] == y[1] else None, True
                del fields[i + size : i + 2 * size]
            else:
                i += 1
    return fields


def align(one: list[Field], other: list[Field]) -> list[Field]:
    """The wrapper that matches what either wrapper matches.

    Fields under equal paths meet, and differing texts become slots. Fields that only one side has become optional:
    they are on fewer pages than the wrapper.
    """
    match = SequenceMatcher(None, [x[0] for x in one], [x[0] for x in other], autojunk=False)
    merged: list[Field] = []
    for kind, a, b, c, d in match.get_opcodes():
        if kind == "equal":
            merged += [[x[0], x[1] if x[1] == y[1] else None, x[2] + y[2], x[3] or y[3]]
                       for x, y in zip(one[a:b], other[c:d], strict=True)]
        else:
            merged += one[a:b] + other[c:d]
    return merged


def fixed_texts(wrapper: list[Field], pages: int = 0) -> list[list[str]]:
    """Paths and texts that the template of so many pages fixes. Where no text varies, nothing is known."""
    if all(x[1] is not None for x in wrapper):
        return []
    return [[x[0], x[1]] for x in wrapper if x[1] is not None and x[2] >= _LEAST_PAGES and 2 * x[2] > pages]


def main_text(blocks: list[Block], fixed: set[tuple[str, str]]) -> str:
    """The article's blocks, one on each line: those of article and main elements, or else all page content."""
    content = [x for x in blocks if not x.apart]
    own = [x for x in content if x.main]
    return "\n".join(x.text for x in own or content if x.main or (x.path, x.text) not in fixed)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page from its whole markup.

    ``pages`` has ``page_id``, ``url`` and ``html``. Returns one row per page, repeated rows included: ``page_id``,
    ``url``, ``text`` (blocks joined by line feeds, white space inside a block as one blank) and ``n_chars``. Null
    and empty pages and those without an article have an empty text. Pages without a host share no wrapper.

    Of pages with the same content only one is used to learn. Each task aligns its pages into one wrapper per host;
    these few rows per host are then aligned with each other. Pages are read again to apply the wrappers, and only travel if the wrappers are too many to
    be sent to all tasks.
    """
    spark = pages.sparkSession
    ship_package(spark)
    host = F.lower(F.regexp_extract("url", r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    def structures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [page_blocks(x) for x in batch["html"].to_pylist()]
            content = ["\n".join(x.text for x in blocks if not x.apart) for blocks in pages]
            yield pa.RecordBatch.from_arrays(
                [batch["host"], pa.array([hashlib.sha256(x.encode("utf-8", "replace")).digest() for x in content], pa.binary()),
                 pa.array([json.dumps(page_fields(x)) for x in pages], pa.string())], ["host", "content", "wrapper"])

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, list[Field]] = {}
        counts: Counter[str] = Counter()
        for batch in batches:
            for name, text in zip(batch["host"].to_pylist(), batch["wrapper"].to_pylist(), strict=True):
                wrappers[name] = align(wrappers[name], json.loads(text)) if name in wrappers else json.loads(text)
                counts[name] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(wrappers, pa.string()), pa.array(map(json.dumps, wrappers.values()), pa.string()),
             pa.array([counts[x] for x in wrappers], pa.int64())], ["host", "wrapper", "pages"])

    def unite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            wrappers: dict[str, list[Field]] = {}
            counts: Counter[str] = Counter()
            for name, text, n in zip(*(table[x].to_pylist() for x in ("host", "wrapper", "pages")), strict=True):
                wrappers[name] = align(wrappers[name], json.loads(text)) if name in wrappers else json.loads(text)
                counts[name] += n
            fixed = {k: json.dumps(v) for k, x in wrappers.items() if (v := fixed_texts(x, counts[k]))}
            yield pa.RecordBatch.from_arrays(
                [pa.array(fixed, pa.string()), pa.array(fixed.values(), pa.string())], ["host", "fixed"])

    found = pages.where("host != ''").select("host", "html").mapInArrow(structures, "host string, content binary, wrapper string")
    found = found.groupBy("host", "content").agg(F.min("wrapper").alias("wrapper")).select("host", "wrapper")
    wrappers = found.mapInArrow(learn, "host string, wrapper string, pages long")
    wrappers = wrappers.withColumn("key", F.xxhash64("host")).repartition("key").sortWithinPartitions("key", "host", "wrapper")
    wrappers = staged(wrappers.mapInArrow(unite, "host string, fixed string"), "wrappers")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str | None, set[tuple[str, str]]] = {}
        for batch in batches:
            texts = []
            for page, fixed in zip(batch["html"].to_pylist(), batch["fixed"].to_pylist(), strict=True):
                if fixed not in known:
                    known = {fixed: {tuple(x) for x in json.loads(fixed or "[]")}}
                texts.append(main_text(page_blocks(page), known[fixed]))
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"].cast(pa.int64()), batch["url"], pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.join(wrappers, "host", "left").select("page_id", "url", "html", "fixed").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
