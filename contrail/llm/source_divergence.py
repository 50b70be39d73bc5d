"""How far the sources of each language differ in the words they use.

Every task indexes its documents once, in memory.  A full index leaves as a run
sorted by term; the shuffle merges the runs of a shard, and one pass over them
sums the frequencies.  Only terms that enough documents hold go further.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.work_tables import written

# Runs of letters A-Z and of all characters beyond ASCII, as UTF-8 bytes.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
ENTRIES_IN_MEMORY = 400_000
CELLS_AT_ONCE = 2_000_000

RUN = "lang string, term binary, source string, occurrences bigint, documents bigint"
FREQUENCIES = "lang string, term binary, sources array<string>, counts array<bigint>"
SUMS = ["occurrences", "documents"]


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Indexes (lang, source, text) rows; every full block of postings leaves sorted by term."""
    block: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            terms = TERM.findall(text.lower())  # bytes: only A-Z change
            occurrences, documents = block[lang, source]
            occurrences.update(terms)
            documents.update(set(terms))
            if sum(len(x) for x, _ in block.values()) >= ENTRIES_IN_MEMORY:
                yield from _run(block)
                block.clear()
    yield from _run(block)


def _run(block: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    for (lang, source), (occurrences, documents) in block.items():
        terms = sorted(occurrences)
        for k in range(0, len(terms), 50_000):
            part = terms[k : k + 50_000]
            columns = {
                "lang": pa.array([lang] * len(part)),
                "term": pa.array(part, pa.binary()),
                "source": pa.array([source] * len(part)),
                "occurrences": pa.array(map(occurrences.get, part), pa.int64()),
                "documents": pa.array(map(documents.get, part), pa.int64()),
            }
            yield pa.RecordBatch.from_pydict(columns)


def _merge(batches: Iterator[pa.RecordBatch], min_documents: int) -> Iterator[pa.RecordBatch]:
    """Sums rows that arrive sorted by language and term; what waits is one term's sources at most."""

    def finished(table: pa.Table) -> Iterator[pa.RecordBatch]:
        terms = table.group_by(["lang", "term"], use_threads=False).aggregate(
            [("documents", "sum"), ("source", "list"), ("occurrences", "list")]
        )
        terms = terms.filter(pc.greater_equal(terms["documents_sum"], min_documents))
        columns = [terms["lang"], terms["term"], terms["source_list"], terms["occurrences_list"]]
        yield from pa.table(columns, names=["lang", "term", "sources", "counts"]).to_batches()

    waiting = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([waiting, table]) if waiting else table
        summed = table.group_by(["lang", "term", "source"], use_threads=False).aggregate([(c, "sum") for c in SUMS])
        summed = summed.select(["lang", "term", "source", "occurrences_sum", "documents_sum"]).rename_columns(
            ["lang", "term", "source", *SUMS]
        )
        last = table.slice(table.num_rows - 1)
        open_term = pc.and_(
            pc.equal(summed["lang"], last["lang"][0]), pc.equal(summed["term"], last["term"][0])
        )
        waiting = summed.filter(open_term)
        yield from finished(summed.filter(pc.invert(open_term)))
    if waiting:
        yield from finished(waiting)


def term_frequencies(documents: DataFrame, min_documents: int) -> DataFrame:
    """Terms that ``min_documents`` documents of a language hold, with their number in each source.

    ``documents`` has the columns ``lang``, ``source`` and ``text`` without nulls.
    A term's runs meet in one shard: one row per task and source at most.
    """
    runs = documents.select("lang", "source", F.col("text").cast("binary")).mapInArrow(_index, RUN)
    shards = runs.repartition("lang", "term").sortWithinPartitions("lang", "term")
    return shards.mapInArrow(lambda batches: _merge(batches, min_documents), FREQUENCIES)


def _shares(counts: np.ndarray, totals: np.ndarray | int, smoothing: int, scale_digits: int) -> np.ndarray:
    """1 + floor(10**scale_digits * (counts + smoothing) / totals), digit by digit so that nothing overflows."""
    rest, found = counts + smoothing, np.zeros(np.broadcast(counts, totals).shape, np.int64)
    for _ in range(scale_digits):
        rest = rest * 10
        found = found * 10 + rest // totals
        rest = rest % totals
    return found + 1


def _pair_corrections(
    batches: Iterator[pa.RecordBatch], totals: dict[str, dict[str, int]], smoothing: int, scale_digits: int
) -> Iterator[pa.RecordBatch]:
    """Differences between sources over the terms of a task, beyond those of two sources without the term.

    Rare terms touch few sources, so a term costs its sources times all of its language.
    """
    names = {lang: list(own) for lang, own in totals.items()}
    places = {lang: {s: k for k, s in enumerate(own)} for lang, own in names.items()}
    sizes = {lang: np.array(list(own.values()), np.int64) for lang, own in totals.items()}
    either: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in dict.fromkeys(langs):
            own, size = batch.filter(pa.array(langs == lang)), sizes[lang]
            absent = _shares(np.zeros(len(size), np.int64), size, smoothing, scale_digits)
            apart = np.abs(absent[:, None] - absent)
            found = either.setdefault(lang, np.zeros((len(size), len(size)), np.int64))
            rows = max(1, CELLS_AT_ONCE // len(size))
            for k in range(0, own.num_rows, rows):
                part = own.slice(k, rows)
                counts = np.zeros((part.num_rows, len(size)), np.int64)
                terms = pc.list_parent_indices(part.column("sources")).to_numpy()
                sources = [places[lang][s] for s in pc.list_flatten(part.column("sources")).to_pylist()]
                counts[terms, sources] = pc.list_flatten(part.column("counts")).to_numpy()
                shares = _shares(counts, size, smoothing, scale_digits)
                for s in np.unique(sources):
                    held = counts[:, s] > 0
                    more = np.abs(shares[held] - shares[held, s, None]) - apart[s]
                    both = counts[held] > 0
                    # A term of both sources comes up once for each of them: it counts for the first only.
                    both[:, s:] = False
                    more[both] = 0
                    found[s] += more.sum(axis=0)
    for lang, found in either.items():
        found = found + found.T
        a, b = np.nonzero(found)
        columns = [pa.array(x, pa.string()) for x in ([lang] * len(a), *([names[lang][k] for k in y] for y in (a, b)))]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(found[a, b])], names=["lang", "source", "item", "more"])


def source_divergence(
    docs: DataFrame,
    min_documents: int = 30,
    top_terms: int = 50,
    smoothing: int = 5,
    scale_digits: int = 9,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Which sources of a language differ most, and by which terms.

    A term's share in a source is ``1 + floor(10**scale_digits * (count + smoothing)
    / (all + smoothing * terms))``, in whole numbers.  Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank``:

    - part ``pair``: every other source of the language and the sum over all
      terms of the differences between both shares;
    - part ``term``: the ``top_terms`` terms whose share in the source exceeds
      that in the whole language most, and by how much.

    Null texts, languages and sources count as empty strings.  Repeated rows are
    documents of their own.  A source whose texts are all empty still has pairs;
    without any frequent term their value is 0.  Ties go by item.  An empty table
    gives no rows; other columns are ignored.

    A result holds a row per pair of sources, so their list is small beside it
    and is sent to the tasks.
    """
    empty = F.lit("")
    documents = docs.select(
        F.coalesce(lang_col, empty).alias("lang"),
        F.coalesce(source_col, empty).alias("source"),
        F.coalesce(text_col, empty).alias("text"),
    )
    terms = written(term_frequencies(documents, min_documents), "term-frequencies")
    in_source = terms.select(
        "lang",
        "term",
        F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("in_lang"),
        F.explode(F.arrays_zip("sources", "counts")).alias("own"),
    ).select("lang", "term", "in_lang", F.col("own.sources").alias("source"), F.col("own.counts").alias("count"))

    vocabulary = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    sizes = in_source.groupBy("lang", "source").agg(F.sum("count").alias("size"))
    none = F.lit(0).cast("long")
    groups = written(
        documents.select("lang", "source")
        .distinct()
        .join(sizes, ["lang", "source"], "left")
        .join(vocabulary, "lang", "left")
        .select("lang", "source", F.coalesce("size", none).alias("size"), F.coalesce("terms", none).alias("terms")),
        "source-sizes",
    )
    langs = groups.groupBy("lang").agg(F.sum("size").alias("lang_size"))

    def share(count: Column, size: Column) -> Column:
        wide = (count + smoothing).cast("decimal(20,0)") * F.lit(10**scale_digits).cast("decimal(11,0)")
        return F.call_function("div", wide, (size + smoothing * F.col("terms")).cast("decimal(20,0)")) + 1

    order = [F.col("value").desc(), F.col("item")]
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)).alias("rank")
    excess = share(F.col("count"), F.col("size")) - share(F.col("in_lang"), F.col("lang_size"))
    distinctive = (
        in_source.join(groups, ["lang", "source"])
        .join(langs, "lang")
        .select("lang", "source", F.col("term").cast("string").alias("item"), excess.alias("value"))
        .filter("value > 0")
        .select("lang", "source", F.lit("term").alias("part"), "item", "value", rank)
        .filter(F.col("rank") <= top_terms)
    )

    totals: dict[str, dict[str, int]] = {}
    for row in groups.filter("terms > 0").collect():
        totals.setdefault(row.lang, {})[row.source] = row.size + smoothing * row.terms
    corrections = (
        terms.mapInArrow(
            lambda batches: _pair_corrections(batches, totals, smoothing, scale_digits),
            "lang string, source string, item string, more bigint",
        )
        .groupBy("lang", "source", "item")
        .agg(F.sum("more").alias("more"))
    )
    absent = F.when(F.col("terms") > 0, share(F.lit(0), F.col("size"))).otherwise(0)
    own = groups.select("lang", "source", "terms", absent.alias("own_absent"))
    other = groups.select("lang", F.col("source").alias("item"), absent.alias("other_absent"))
    value = F.col("terms") * F.abs(F.col("own_absent") - F.col("other_absent")) + F.coalesce("more", none)
    pairs = (
        own.join(other, "lang")
        .filter("source <> item")
        .join(corrections, ["lang", "source", "item"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value"))
        .select("*", rank)
    )
    return pairs.unionByName(distinctive)
