"""Finding benchmark passages in training documents by winnowing.

Every text is fingerprinted with the same rule: of the k-word hashes in each
sliding window, the smallest (leftmost of equals) is kept. Two texts that
share a span of ``span_words`` words therefore share a fingerprint at the same
place of that span. Fingerprints of documents and benchmark meet in a join,
and each meeting is extended word by word to both sides to the common span.

Everything is declared with DataFrame functions. A document's fingerprints are
joined in the task that reads its text as long as Spark finds the benchmark's
small enough to broadcast.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of ASCII digits, lower-case ASCII letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def with_word_hashes(texts: DataFrame, text_column: str) -> DataFrame:
    """Add ``hashes``, one per word; null and wordless texts get an empty list."""
    words = F.regexp_extract_all(lower_ascii(F.coalesce(F.col(text_column), F.lit(""))), F.lit(WORD), F.lit(0))
    return texts.withColumn("hashes", F.transform(words, lambda word: F.xxhash64(word)))


def with_fingerprints(texts: DataFrame, gram: int, span: int) -> DataFrame:
    """Add ``prints``: for each window of ``span`` words the smallest hash of
    ``gram`` words, once per place, as (print, at, near). ``near`` holds the
    word hashes from ``span - gram`` before the gram to as many after it, with
    null beyond the text's ends."""
    reach = span - gram
    indexes = lambda size: F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.array().cast("array<int>"))
    grams = F.transform(indexes(F.size("hashes") - gram + 1), lambda i: F.xxhash64(*[F.get("hashes", i + j) for j in range(gram)]))
    texts = texts.withColumn("grams", grams)
    if reach:
        least = F.transform(indexes(F.size("grams") - reach), lambda i: F.least(*[F.get("grams", i + j) for j in range(reach + 1)]))
        texts = texts.withColumn("least", least)
    else:
        texts = texts.withColumn("least", F.col("grams"))
    # A window brings a new fingerprint if its smallest hash differs from that
    # of the window before, or if that one stood at the word just left behind.
    fresh = F.filter(
        indexes(F.size("least")),
        lambda i: (i == 0) | (F.get("least", i) != F.get("least", i - 1)) | (F.get("grams", i - 1) == F.get("least", i - 1)),
    )
    near = lambda at: F.array(*[F.get("hashes", at + j) for j in range(-reach, gram + reach)])

    def printed(i: Column) -> Column:
        at = i
        for j in reversed(range(reach + 1)):
            at = F.when(F.get("grams", i + j) == F.get("least", i), i + j).otherwise(at)
        return F.struct(F.get("least", i).alias("print"), at.alias("at"))

    return texts.withColumn(
        "prints",
        F.transform(
            F.transform(fresh, printed),
            lambda p: F.struct(p["print"].alias("print"), p["at"].alias("at"), near(p["at"]).alias("near")),
        ),
    )


def matching(near: Column, other: Column, places: list[int]) -> Column:
    """How many of ``places``, in order, hold equal words before the first that differ."""
    count = F.lit(len(places))
    for n, place in reversed(list(enumerate(places))):
        count = F.when(F.coalesce(F.get(near, F.lit(place)) == F.get(other, F.lit(place)), F.lit(False)), count).otherwise(n)
    return count


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    span_words: int = 10,
    gram_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """One row per document row: its id, ``n_words``, ``spans`` (sorted word
    ranges [start, end) that occur in the benchmark; they may overlap) and
    ``items`` (ids of the benchmark items they occur in).

    A range is any occurrence of ``span_words`` consecutive words of an item,
    or of a whole item that is shorter. Null and wordless texts match nothing,
    on either side. Repeated documents are each reported; with an empty
    benchmark every document has empty lists.
    """
    items = with_word_hashes(benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("item_text")), "item_text")
    lengths = [row.n for row in items.select(F.least(F.size("hashes"), F.lit(span_words)).alias("n")).distinct().collect() if row.n]
    rows = with_word_hashes(
        documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("doc_text")), "doc_text"
    ).drop("doc_text")
    no_span = "struct<start:int,end:int>"
    found = rows.select("row", "id", F.size("hashes").cast("long").alias("n_words"), F.lit(None).cast(no_span).alias("span"), F.lit(None).cast(items.schema["item"].dataType).alias("item")) if not lengths else None
    for n in lengths:
        gram = min(gram_words, n) if n == span_words else n
        reach = n - gram
        of_length = (F.size("hashes") >= n) if n == span_words else (F.size("hashes") == n)
        item_prints = (
            with_fingerprints(items.where(of_length), gram, n).select("item", "prints")
            .select("item", F.inline_outer("prints")).select("item", "print", F.col("near").alias("item_near"))
        )
        # The outer form keeps Spark from testing the list's length below the
        # hashing, which would hash each text once per word. One further row per document keeps those without a match and carries the word count.
        document = F.array(F.struct(F.lit(None).cast("long").alias("print"), F.lit(-1).alias("at"), F.lit(None).cast("array<long>").alias("near")))
        prints = (
            with_fingerprints(rows, gram, n)
            .select("row", "id", F.size("hashes").cast("long").alias("n_words"), F.concat(document, "prints").alias("prints"))
            .select("row", "id", "n_words", F.inline_outer("prints"))
        )
        left = matching(F.col("near"), F.col("item_near"), list(range(reach - 1, -1, -1)))
        right = matching(F.col("near"), F.col("item_near"), list(range(reach + gram, gram + 2 * reach)))
        met = (
            prints.join(item_prints, "print", "left")
            .where(F.col("item_near").isNotNull() | (F.col("at") < 0))
            .withColumn("left", left).withColumn("right", right)
            .where((F.col("at") < 0) | (F.col("left") + F.col("right") >= reach))
            .select(
                "row", "id", "n_words",
                F.when(F.col("at") >= 0, F.struct((F.col("at") - F.col("left")).alias("start"), (F.col("at") + gram + F.col("right")).alias("end"))).alias("span"),
                "item",
            )
        )
        found = met if found is None else found.unionByName(met)
    return found.groupBy("row", "id").agg(
        F.max("n_words").alias("n_words"), F.sort_array(F.collect_set("span")).alias("spans"), F.sort_array(F.collect_set("item")).alias("items")
    ).select(F.col("id").alias(id_column), "n_words", "spans", "items")


def covered_words(spans: Column) -> Column:
    """How many words sorted, possibly overlapping ranges cover together."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto"))
    step = lambda total, span: F.struct(
        (total["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], total["upto"]))).alias("n"),
        F.greatest(total["upto"], span["end"]).alias("upto"),
    )
    return F.aggregate(spans, start, step, lambda total: total["n"])
