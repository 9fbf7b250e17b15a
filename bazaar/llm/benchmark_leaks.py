"""Benchmark questions inside training documents, also with changed numbers and names.

Texts are reduced to templates: numbers, units and names become typed placeholders,
all other words are lower-cased.  Runs of template words are hashed, and the runs
of documents that occur in a benchmark item are joined with the item's runs by hash.
Runs that line up, apart from some words put in or left out, are one finding if every
value of the item was replaced by one and the same value throughout.  Runs of plain words, without placeholders, are
compared in the same way and find exact copies of any text.  So a question is found again
with other numbers in it, while texts that merely share a pattern are not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 8  # template words in a run
LEAST_WORDS = 5  # shorter benchmark items say too little to be found
DRIFT = 0.25  # words put in or left out, as a share of the item, over which runs still line up
PROBE_WINDOWS = 2_000_000  # benchmark runs that tasks hold at a time
KNOWN_WORDS = 200_000  # words whose template a task remembers

# Letters of scripts without spaces between words: Thai, Lao, Burmese, Khmer, Japanese, Chinese.
SPACELESS = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
# A number, a currency or percent sign, or a word with the sentence end before it, if any.
TOKEN = re.compile(rf"\d+(?:[.,]\d+)*|[$€£¥%]|(?:[.!?:\n]\s*)?(?:[{SPACELESS}]|[^\W\d_{SPACELESS}]+)")
# Units of measure and currencies that count as a unit placeholder.
UNITS = frozenset(
    "$ € £ ¥ % percent mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram "
    "kilograms ounce ounces pound pounds ton tons ml l liter liters litre litres gallon gallons second seconds "
    "minute minutes hour hours day days week weeks month months year years dollar dollars cent cents euro "
    "euros meter meters metre metres kilometer kilometers kilometre kilometres degree degrees".split())
NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"
NAME_CODE = np.uint64(xxhash.xxh3_64_intdigest(NAME))
SENTENCE_START = ".!?: \t\r\n\v\f"


def template_word(token: str) -> str:
    """Placeholder or lower-cased word; a capitalised word inside a sentence is a name."""
    word = token.lstrip(SENTENCE_START)
    if word[0].isdigit():
        return NUMBER
    if word.lower() in UNITS:
        return UNIT
    if word == token and len(word) > 1 and word[0].isupper() and word[1:].islower():
        return NAME
    return word.lower()


class WordCodes(dict):
    """64-bit code of each token's template word or plain word, remembered up to a bound."""

    def __init__(self, plain: bool):
        super().__init__()
        self.plain = plain

    def __missing__(self, token: str) -> int:
        word = token.lstrip(SENTENCE_START).lower() if self.plain else template_word(token)
        code = xxhash.xxh3_64_intdigest(word, seed=int(self.plain))
        if len(self) < KNOWN_WORDS and len(token) < 40:
            self[token] = code
        return code


def run_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` codes."""
    count = max(len(codes) - size + 1, 0)
    hashes = np.full(count, size, np.uint64)
    for at in range(size):
        hashes = (hashes ^ codes[at:at + count]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes


def units(tokens: list[str], codes: WordCodes) -> tuple[np.ndarray, np.ndarray]:
    """Codes of a text's words, and the token each starts at; name placeholders in a row are one."""
    coded = np.fromiter(map(codes.__getitem__, tokens), np.uint64, len(tokens))
    is_name = coded == NAME_CODE
    starts = np.flatnonzero(~(is_name & np.concatenate([[False], is_name[:-1]])))
    return coded[starts], starts


def slots(tokens: list[str], starts: np.ndarray, at: int, size: int) -> list[str]:
    """The values behind a run's placeholders, in order."""
    ends = [*starts[at + 1:at + size + 1], len(tokens)]
    return [" ".join(tokens[start:end]).lstrip(SENTENCE_START) for start, end in zip(starts[at:at + size], ends)
            if template_word(tokens[start]) in (NUMBER, UNIT, NAME)]


def tokens_of(text: str | None) -> list[str]:
    return TOKEN.findall("\n" + text) if text else []


def benchmark_runs(benchmark: DataFrame, window: int) -> DataFrame:
    """Runs of all items: ``hash, item_id, item_at, item_slots, size, words`` (in the item's runs), ``plain``.

    An item shorter than the window is one run.  Runs with more placeholders than words are looked
    for as plain words only.  The first run is also listed with its first word as a name, which a
    capitalised word is after a quote or a bracket; ``same_first`` says that it must be the same word.
    """
    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forms = WordCodes(plain=False), WordCodes(plain=True)
        for batch in batches:
            rows = []
            for item_id, text, codes in ((*item, codes) for item in zip(batch["item_id"], batch["text"]) for codes in forms):
                tokens = tokens_of(text)
                coded, starts = units(tokens, codes)
                size = min(window, len(coded))
                if size < min(LEAST_WORDS, window):
                    continue
                hashes = run_hashes(coded, size)
                runs = [(at, [] if codes.plain else slots(tokens, starts, at, size)) for at in range(len(hashes))]
                runs = [(at, values) for at, values in runs if 2 * len(values) <= size]
                words = len({word for at, _ in runs for word in range(at, at + size)})
                rows += [(int(hashes[at].view(np.int64)), item_id, at, values, size, words, codes.plain, False)
                         for at, values in runs]
                inside = [tokens[0].lstrip(SENTENCE_START), *tokens[1:]]
                coded, starts = units(inside, codes)
                if not codes.plain and runs and runs[0][0] == 0 and coded[0] == NAME_CODE and len(coded) >= size:
                    first = int(run_hashes(coded[:size], size)[0].view(np.int64))
                    rows.append((first, item_id, 0, slots(inside, starts, 0, size), size, words, False, True))
            yield pd.DataFrame(rows, columns=["hash", "item_id", "item_at", "item_slots", "size", "words", "plain", "same_first"])

    return (benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), "text").distinct()
            .mapInPandas(explode, "hash long, item_id long, item_at int, item_slots array<string>, size int, words int, "
                                  "plain boolean, same_first boolean"))


def matching_runs(docs: DataFrame, hashes: np.ndarray, sizes: list[int]) -> DataFrame:
    """Runs of all documents whose hash is among ``hashes`` (sorted): ``hash, doc_id, doc_at, doc_slots``."""
    shared = docs.sparkSession.sparkContext.broadcast(hashes)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, forms = shared.value, (WordCodes(plain=False), WordCodes(plain=True))
        marks = np.zeros(1 << 22, bool)  # most runs are ruled out by one look at their hash's last bits
        low = np.uint64(len(marks) - 1)
        marks[known & low] = True
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                tokens = tokens_of(text)
                for (coded, starts), size, plain in ((units(tokens, codes), size, codes.plain)
                                                     for codes in forms for size in sizes):
                    found = run_hashes(coded, size)
                    at = np.flatnonzero(marks[found & low])
                    near = np.searchsorted(known, found[at]).clip(max=len(known) - 1)
                    rows += [(int(found[one].view(np.int64)), doc_id, int(one), [] if plain else slots(tokens, starts, one, size))
                             for one in at[known[near] == found[at]]]
            yield pd.DataFrame(rows, columns=["hash", "doc_id", "doc_at", "doc_slots"])

    return (docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
            .mapInPandas(search, "hash long, doc_id long, doc_at int, doc_slots array<string>"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, least_share: float = 0.5) -> DataFrame:
    """Documents that contain a benchmark item, at least ``least_share`` of its words in matching runs.

    Returns one row per document and item found: ``doc_id``, ``item_id``,
    ``share`` (of the item's words) and ``reworded`` (true if a number, unit or name
    differs).  Rows with a NULL id or text cannot be found; repeated rows count once; items under
    five words (characters, in scripts without spaces) are not looked for.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    runs = benchmark_runs(benchmark, window)
    sizes = sorted(row.size for row in runs.select(F.col("size")).distinct().collect())
    blocks = max(1, -(-runs.count() // PROBE_WINDOWS))
    found = spark.createDataFrame([], "hash long, doc_id long, doc_at int, doc_slots array<string>")
    for block in range(blocks if sizes else 0):
        own = runs.where(F.pmod("hash", F.lit(blocks)) == block).select("hash").distinct().toPandas()["hash"]
        found = found.union(matching_runs(docs, np.sort(own.to_numpy(np.int64).view(np.uint64)), sizes))
    pairs = F.arrays_zip("item_slots", "doc_slots")
    same = ~F.col("same_first") | (F.get("item_slots", F.lit(0)) == F.get("doc_slots", F.lit(0)))
    aligned = (found.join(runs, "hash").where(same).withColumn("shift", F.col("doc_at") - F.col("item_at"))
               .groupBy("doc_id", "item_id", "plain", "size", "words", "shift")
               .agg(F.collect_set("item_at").alias("places"),
                    F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs")))
    near = (Window.partitionBy("doc_id", "item_id", "plain", "size", "words")
            .orderBy((1000 * F.col("shift") / F.col("words")).cast("long")).rangeBetween(0, int(1000 * DRIFT)))
    stretch = F.struct(*[F.array_distinct(F.flatten(F.collect_list(name).over(near))).alias(name)
                         for name in ("places", "pairs")])
    # One offset alone counts too: a chance match beside it may hold other values.
    stretches = (aligned.withColumn("wide", stretch)
                 .withColumn("stretch", F.explode(F.array(F.struct("places", "pairs"), "wide")))
                 .select("doc_id", "item_id", "size", "words", "stretch.*"))
    words = F.flatten(F.transform("places", lambda at: F.sequence(at, at + F.col("size") - 1)))
    consistent = F.size("pairs") == F.size(F.array_distinct("pairs.item_slots"))
    reworded = F.exists("pairs", lambda pair: pair["item_slots"] != pair["doc_slots"])
    return (stretches.withColumns({"share": F.size(F.array_distinct(words)) / F.col("words"), "reworded": reworded})
            .where(consistent & (F.col("share") >= least_share)).groupBy("doc_id", "item_id")
            .agg(F.max("share").alias("share"),
                 F.max_by("reworded", F.struct("share", ~F.col("reworded"))).alias("reworded")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, least_share: float = 0.5) -> DataFrame:
    """Documents without those that contain a benchmark item; rows without a doc_id stay."""
    leaks = find_leaks(docs, benchmark, window, least_share).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")
