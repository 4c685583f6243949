"""The main text of web pages, without the boilerplate that a site repeats.

The text of all pages of a host goes into suffix arrays, in which runs of words
that many pages share are neighbours.  Such runs are boilerplate and go; the
unique runs stay.  The markup then checks this: text in menus, footers,
sidebars and the like goes though it may be unique, and on a page with an
``article`` or ``main`` element only that element's text stays, with the
passages that it shares with other articles.  So the shared runs decide where
the markup leaves a doubt, as on pages without such an element or in a block of
the class ``post-share``.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginlens.llm import suffixes, words
from loginlens.llm.workers import map_batches, runs
from loginlens.session import job_folder

# Boilerplate is a run of so many tokens on so many different pages of a host, and on this share of them.
SHARED_TOKENS = suffixes.RUN_WORDS
SHARED_PAGES = 3
SHARED_PART = 0.05
# A host with more HTML than this has several suffix arrays, each of about so much HTML.
ARRAY_BYTES = 8 << 20
# Up to so many shared runs of all hosts are sent to every task.
BROADCAST_RUNS = 4_000_000

_TAG = re.compile(r"<(?:!--.*?(?:--!?>|\Z)|[!?][^>]*+(?:>|\Z)|"
                  r"(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+[^>]*+)(?:>|\Z))", re.S)
_ATTRIBUTE = re.compile(r"\b(class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_WORD = re.compile(r"[a-z0-9]+")
_TOKEN = re.compile(r"[^ \t\n\v\f\r]+")

# Elements by what they do to the text around and inside them.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("iframe noembed noframes script style svg template textarea title xmp".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
                   "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
NO_CONTENT = frozenset("aside button dialog footer form head header menu nav noscript object select".split())
CLOSED_BY_BLOCK = frozenset(["p"])
CLOSED_BY_SAME = frozenset("dd dt li option td th tr".split())
# Names in class, id and role attributes that mark what is not the article; as a part of a longer name they leave a doubt.
NOT_ARTICLE = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# These may hold an article's title.
HEADERS = frozenset(["header", "masthead"])

KEPT, DOUBTFUL, SKIPPED = range(3)


def _names(attributes: str) -> set[str]:
    return {n for _, value in _ATTRIBUTE.findall(attributes) for n in value.strip("\"'").lower().split()}


def _verdict(tag: str, names: set[str], in_article: bool) -> int:
    """What the markup says about the text of an element that is no article itself."""
    certain = NOT_ARTICLE - HEADERS if in_article else NOT_ARTICLE
    if tag == "form" and not in_article:
        return DOUBTFUL  # it may go around the whole page
    if tag in NO_CONTENT and not (tag == "header" and in_article) or names & certain:
        return SKIPPED
    return DOUBTFUL if any(w in certain for n in names for w in _WORD.findall(n)) else KEPT


def page_blocks(page: str | None) -> tuple[list[str], list[bool]]:
    """The page's text blocks that the markup does not exclude, and for each whether it is in doubt.

    Character references are decoded and white space is made one space.  A
    header inside an article belongs to it, and an article inside a doubtful
    element is in no doubt.
    """
    if not page:
        return [], []
    found: dict[int, list[tuple[str, bool]]] = {}
    stack: list[tuple[str, int, int]] = [("", KEPT, 0)]
    text: list[str] = []
    best = 0

    def flush():
        if text:
            block = " ".join(html.unescape("".join(text)).split())
            if block and stack[-1][1] < SKIPPED:
                found.setdefault(stack[-1][2], []).append((block, not best or stack[-1][1] == DOUBTFUL))
            text.clear()

    def close(names, within=None):
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in names:
                del stack[i:]
                return
            if within is not None and stack[i][0] not in within:
                return

    at = 0
    while at < len(page):
        tag = _TAG.search(page, at)
        if stack[-1][1] < SKIPPED:
            text.append(page[at:tag.start() if tag else len(page)])
        if not tag:
            break
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if name == "br":
            text.append(" ")
        if name not in INLINE:
            flush()
        if tag[1]:
            if stack[-1][0] == name:
                flush() if name not in INLINE or stack[-1][1] != stack[-2][1] else None
                stack.pop()
            elif any(s[0] == name for s in stack):
                flush()
                close({name})
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in VOID:
            continue
        if name not in INLINE:
            close(CLOSED_BY_BLOCK, INLINE | CLOSED_BY_BLOCK)
            if name in CLOSED_BY_SAME:
                close({name}, INLINE | {name})
        _, state, level = stack[-1]
        if state < SKIPPED:
            names = _names(tag[3]) if "=" in tag[3] else set()
            if name == "article" or "articlebody" in names:
                state, level = (SKIPPED, level) if names & NOT_ARTICLE else (KEPT, 2)
            elif name == "main" or "main" in names and "role" in tag[3].lower():
                state, level = KEPT if level < 1 else state, max(level, 1)
            elif name not in ("html", "body"):
                state = max(state, _verdict(name, names, level == 2))
            best = max(best, level)
        if (state, level) != stack[-1][1:]:
            flush()
        stack.append((name, state, level))
    flush()
    blocks = found.get(best, [])
    return [b for b, _ in blocks], [doubt for _, doubt in blocks]


def _texts(pages: pa.Array) -> tuple[list[tuple[list[str], list[bool]]], list[pa.Array]]:
    """The blocks of every page, and the page's text that is in no doubt and that is in doubt."""
    found = [page_blocks(t) for t in pages.to_pylist()]
    return found, [pa.array([" ".join(b for b, d in zip(*f) if d == doubt) for f in found], pa.string())
                   for doubt in (False, True)]


def _word_rows(batches):
    """The word ids of every page's text, once for each text that a task meets on a host.

    Text in doubt has rows of its own, as it is compared with other such text.
    ``page`` is a hash of the page's whole text.
    """
    seen = set()
    for batch in batches:
        for part in words.slices(batch):
            found, texts = _texts(part.column("text"))
            hosts = part.column("host").to_pylist()
            pages = [int.from_bytes(blake2b("\n\n".join(f[0]).encode(), digest_size=8).digest(), "little", signed=True)
                     for f in found]
            new = []
            for host, page, (_, doubts) in zip(hosts, pages, found):
                key = hash((host, page, *doubts))
                new.append(key not in seen)
                seen.add(key)
            for doubt, column in enumerate(texts):
                ids, offsets = suffixes.word_ids(column)
                ids = pa.Array.from_buffers(pa.binary(), len(column), [
                    None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(ids)])
                rows = np.flatnonzero(np.array(new) & (np.diff(offsets) > suffixes.GAP))
                yield pa.RecordBatch.from_arrays(
                    [part.column("host"), pa.array(np.full(len(column), doubt, np.int32)), part.column("arrays"),
                     pa.array(pages, pa.int64()), ids], ["host", "doubt", "arrays", "page", "ids"]).take(pa.array(rows))


def _runs_of_arrays(batches, report_rare=False):
    """The runs that pages of one suffix array share, with the number of those pages; a null run has that of all pages.

    Where a host has several arrays, each leaves out what less than a hundredth
    of its pages share, unless rare runs are asked for.  ``missed`` is the
    largest number of pages that a run can have here without being reported.
    """
    for group in runs(batches, 4):
        ids, offsets = words.text_bytes(group.column("ids"))
        ids, offsets = ids.view(np.uint32), offsets // 4
        distinct, pages = np.unique(group.column("page").to_numpy(), return_inverse=True)
        host, doubt, arrays = (group.column(c)[0].as_py() for c in ("host", "doubt", "arrays"))
        least = SHARED_PAGES if arrays == 1 else 1 if report_rare else -(-len(distinct) // 100)
        places, counts = suffixes.shared_runs(ids, offsets, pages, least)
        found = suffixes.run_hashes(ids, places, host ^ doubt)
        size = len(found) + 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(size, host)), pa.array(np.full(size, doubt, np.int32)),
             pa.array([None, *found.tolist()], pa.int64()), pa.array([len(distinct), *counts.tolist()], pa.int64()),
             pa.array(np.full(size, least - 1))], ["host", "doubt", "run", "pages", "missed"])


def without_places(text: str, doubts: list[bool], places: list[int] | None) -> str:
    """A text without the runs of ``SHARED_TOKENS`` tokens that begin at the given places of its doubtful blocks."""
    if not places:
        return text
    drop = {p + i for p in places for i in range(SHARED_TOKENS)}
    at, kept = 0, []
    for block, doubt in zip(text.split("\n\n"), doubts):
        if doubt:
            tokens = _TOKEN.findall(block)
            block = " ".join(w for i, w in enumerate(tokens, at) if i not in drop)
            at += len(tokens)
        if block:
            kept.append(block)
    return "\n\n".join(kept)


def _without_shared(batches):
    """Every page's text without the shared runs, but with those that the markup knows to be the article's."""
    for batch in batches:
        for part in words.slices(batch):
            found, texts = _texts(part.column("text"))
            hosts, one_each = np.unique(part.column("host").to_numpy(), return_index=True)
            shared = np.sort(part.column("runs").take(pa.array(one_each)).flatten().to_numpy())
            covered = []
            for doubt, column in enumerate(texts):
                ids, offsets = suffixes.word_ids(column)
                starts = suffixes.run_starts(ids, offsets)
                salt = part.column("host").to_numpy()[np.searchsorted(offsets, starts, "right") - 1] ^ doubt
                covered.append((starts[_among(suffixes.run_hashes(ids, starts, salt), shared)], ids, offsets))
            places, _, offsets = covered[1]
            cuts = np.searchsorted(places, offsets)
            result = [without_places("\n\n".join(blocks), doubts, (places[a:b] - start).tolist())
                      for (blocks, doubts), a, b, start in zip(found, cuts, cuts[1:], offsets)]
            yield pa.RecordBatch.from_arrays(
                [part.column("page"), part.column("url"), pa.array(result, pa.string()),
                 pa.array(suffixes.words_in_runs(*covered[0]))], ["page", "url", "text", "n_shared_words"])


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))


def extract_text(pages: DataFrame, page_column: str = "page_id", url_column: str = "url",
                 html_column: str = "html") -> DataFrame:
    """The main text of every page row.

    Returns the id, the URL, ``text``, its blocks joined by an empty line,
    ``n_chars``, and ``n_shared_words``, the number of the text's words in runs
    that many pages of the host have in their articles.  A null or empty page
    has an empty text.  Repeated rows and copies of a page have the same text,
    and only one of them counts as a page of its host.  Pages without a URL have
    one host.
    """
    source = pages.select(F.col(page_column).alias("page"), F.col(url_column).alias("url"),
                          F.xxhash64(_host(F.col(url_column))).alias("host"), F.col(html_column).alias("text"))
    types = {c: source.schema[c].dataType.simpleString() for c in ("page", "url")}
    shared = _shared_runs(source)
    n_runs = shared.agg(F.sum(F.size("runs"))).first()[0] or 0
    if n_runs <= BROADCAST_RUNS:
        shared = F.broadcast(shared)
    return map_batches(source.join(shared, "host", "left"), _without_shared,
                       f"page {types['page']}, url {types['url']}, text string, n_shared_words bigint").select(
        F.col("page").alias(page_column), F.col("url").alias(url_column), "text",
        F.length("text").cast("bigint").alias("n_chars"), "n_shared_words")


def _shared_runs(pages: DataFrame) -> DataFrame:
    """Hashes of the runs that enough pages of a host share, one row for each host that has any.

    The pages of a large host are dealt to several suffix arrays by a hash of
    their text, so that a host of any size is spread over all tasks.  Where runs
    that some arrays left out could matter, the host's arrays report every run.
    The runs are written to the shared checkpoint folder, so that they are found once.
    """
    spark = pages.sparkSession
    large = (pages.groupBy("host").agg(F.ceil(F.sum(F.octet_length("text")) / ARRAY_BYTES).cast("int").alias("arrays"))
             .where("arrays > 1"))
    sized = pages.join(F.broadcast(large), "host", "left").select(
        "host", F.coalesce("arrays", F.lit(1)).alias("arrays"), "text")
    rows = map_batches(sized, _word_rows, "host bigint, doubt int, arrays int, page bigint, ids binary").select(
        "host", "doubt", "arrays", F.pmod("page", "arrays").cast("int").alias("array"), "page", "ids")
    path = job_folder(spark, "main_text")
    _counted_runs(rows, _runs_of_arrays).write.parquet(f"{path}/counted")
    counted = spark.read.parquet(f"{path}/counted")
    unsure = counted.where("pages < least and pages + missed >= least").select("host", "doubt").distinct()
    if not unsure.isEmpty():
        again = _counted_runs(rows.join(F.broadcast(unsure), ["host", "doubt"]), partial(_runs_of_arrays, report_rare=True))
        counted = counted.join(unsure, ["host", "doubt"], "left_anti").unionByName(again)
    (counted.where("pages >= least").groupBy("host").agg(F.collect_list("run").alias("runs"))
     .write.parquet(f"{path}/shared"))
    return spark.read.parquet(f"{path}/shared")


def _counted_runs(rows: DataFrame, function: Callable) -> DataFrame:
    """On how many pages of a host each reported run is, on how many more it may be, and how many make it boilerplate."""
    keys = "host", "doubt", "arrays", "array"
    found = map_batches(rows.select(*keys, "page", "ids").repartition(*keys).sortWithinPartitions(*keys), function,
                        "host bigint, doubt int, run bigint, pages bigint, missed bigint")
    totals = found.groupBy("host", "doubt", "run").agg(F.sum("pages").alias("pages"), F.sum("missed").alias("missed"))
    of_all = F.col("run").isNull()
    return (totals.groupBy("host", "doubt").agg(
        F.greatest(F.lit(SHARED_PAGES), F.ceil(F.max(F.when(of_all, F.col("pages"))) * SHARED_PART)).alias("least"),
        F.max(F.when(of_all, F.col("missed"))).alias("all_missed"),
        F.collect_list(F.when(~of_all, F.struct("run", "pages", "missed"))).alias("runs"))
        .select("host", "doubt", "least", "all_missed", F.explode("runs").alias("found"))
        .select("host", "doubt", "least", "found.run", "found.pages",
                (F.col("all_missed") - F.col("found.missed")).alias("missed")))
