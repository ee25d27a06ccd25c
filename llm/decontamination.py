"""Find benchmark questions in documents, also with other numbers, names and units.

Texts become templates: numbers, names and units of measure give way to typed slots. A
document holds a question if a run of template words equals one of the question's and the
values in the slots correspond one to one, as they do when only parameters were changed.
For that, windows of equal templates are compared by where each slot's value stands first.
Where too few plain words are left to tell a question by, its words must be equal literally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm import tables
from llm.columns import grams, let

#: Template words of a window, and how many plain words it needs for other values to match.
WINDOW, PLAIN = 10, 5
#: Texts are searched in parts of so many windows, so that a window carries only the words near it.
PART = 64
#: Benchmarks of up to so many windows are broadcast (some 100 bytes each); larger ones are shuffled.
BROADCAST_WINDOWS = 200_000
#: Units of measure that count as a slot after a number.
UNITS = ["km", "m", "cm", "mm", "kg", "g", "mg", "l", "ml", "s", "min", "h", "mph", "miles", "feet",
         "inches", "pounds", "dollars", "euros", "cents", "percent", "hours", "minutes", "seconds",
         "days", "weeks", "years", "metres", "meters", "litres", "liters", "grams"]
#: Words that fill a slot begin with a digit or one of these marks, all others with a letter.
_NAME, _UNIT = "\u0001", "\u0002"
#: In front of capitalized words that begin a sentence and may be names.
_START = "\u0080"


def is_slot(word: Column) -> Column:
    return word < ":"


def slot_words(text: Column) -> Column:
    """The lower-case words of a text; names and units carry a mark in front.

    A name is a capitalized word after a word or comma. Other capitalized words, as at the
    start of a sentence, may be names and carry a mark of their own. Separators within
    numbers are left out.
    """
    text = F.regexp_replace(text, r"([0-9])[.,](?=[0-9])", "$1")
    text = F.regexp_replace(text, rf"([0-9]) ?(?=(?:{'|'.join(UNITS)})\b)", f"$1 {_UNIT}")
    text = F.regexp_replace(text, r"(?<=[\p{Ll}0-9,] )(?=\p{Lu}\p{Ll})", _NAME)
    text = F.regexp_replace(text, rf"(?=\p{{Lu}}\p{{Ll}})(?<![\p{{L}}\p{{N}}{_NAME}])", _START)
    return F.array_remove(F.split(F.lower(text), rf"[^\p{{L}}\p{{N}}{_NAME}{_UNIT}{_START}]+"), "")


def common_starts(items: DataFrame) -> list[str]:
    """Words that begin sentences of the items and are no names: they occur in lower case, and never as a name."""
    word = F.col("word")
    bare = F.translate(word, _NAME + _START, "")
    return [r["bare"] for r in items.select(F.explode("words").alias("word")).groupBy(bare.alias("bare")).agg(
        F.max(word.startswith(_START)).alias("starts"), F.max(word == bare).alias("lower"), F.max(word.startswith(_NAME)).alias("name"))
        .where("starts and lower and not name").select("bare").collect()]


#: How a window was read: capitalized words that begin sentences as plain words or as names, or all words literally.
_AS_PLAIN, _AS_NAMES, _LITERAL = 0, 1, 2


def windows(texts: DataFrame, size: int, common: list[str], literally: bool) -> DataFrame:
    """All windows of ``size`` template words: ``place``, ``reading``, ``template`` and the texts' other columns.

    ``texts`` has the column ``words`` from ``slot_words``. A template is the hash of the
    plain words and of the slots' types. Windows with capitalized words that begin a sentence,
    besides the ``common`` ones, come once more with these as names. With ``literally`` all
    windows also come with the hash of their words, numbers and names included. ``readings``
    holds the words around the window in the first two readings and the place where they
    start, for ``agreed``. Long texts come in parts, so memory doesn't grow with a text's length squared.
    """
    keep = [c for c in texts.columns if c != "words"]
    once = lambda **columns: F.explode(F.array(F.struct(*[c.alias(n) for n, c in columns.items()])))  # filters don't copy it
    starts_as_name = lambda w: w.startswith(_START) & ~w.isin([_START + c for c in common])
    named = lambda w: F.when(starts_as_name(w), F.translate(w, _START, _NAME)).otherwise(F.translate(w, _START, ""))
    code = lambda w: F.when(is_slot(w), F.least(F.ascii(w), F.lit(48)).cast("bigint")).otherwise(F.xxhash64(w))
    hashes = lambda words, of: grams(F.transform(words, of), size)

    starts = lambda words: F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0)), F.lit(PART))
    parts = lambda words: F.transform(starts(words), lambda i: F.struct(
        i.alias("start"), F.slice(words, i + 1, F.lit(PART + size - 1)).alias("words")))

    texts = texts.select(*keep, F.explode(let(F.col("words"), parts)).alias("w")).select(*keep, once(
        start=F.col("w.start"), plain=F.transform("w.words", lambda w: F.translate(w, _START, "")), names=F.transform("w.words", named)).alias("readings"))
    found = {"as_plain": hashes(F.col("readings.plain"), code), "as_names": hashes(F.col("readings.names"), code)}
    if literally:
        found["literal"] = hashes(F.col("readings.plain"), lambda w: F.xxhash64(bare(w)))
    texts = texts.select(*keep, "readings", once(**found).alias("h"))
    texts = texts.select(*keep, "readings", F.posexplode(F.arrays_zip(*[F.col(f"h.{n}").alias(n) for n in found])).alias("at", "h"))
    each = F.posexplode(F.array(*[F.col(f"h.{n}") for n in found])).alias("reading", "template")
    texts = texts.select(*keep, "readings", (F.col("readings.start") + F.col("at")).alias("place"), F.col("h.as_plain").alias("_plain"), each)
    return texts.where(f"reading <> {_AS_NAMES} or template <> _plain").drop("_plain")


def bare(word: Column) -> Column:
    return F.translate(word, _NAME + _UNIT, "")


def agreed(size: int, plain: int) -> Column:
    """What must be equal besides the templates for two windows to agree; null if a window can't be told by this reading.

    Equal values must stand in the same slots. A window with slots and fewer than ``plain``
    plain words is too general for that and counts only literally.
    """
    words = F.when(F.col("reading") == _AS_NAMES, F.col("readings.names")).otherwise(F.col("readings.plain"))
    places = lambda own: F.transform(own, lambda w: F.when(is_slot(w), F.array_position(own, w)).otherwise(0))
    general = lambda at: F.exists(at, lambda p: p > 0) & (F.size(F.array_remove(at, 0)) > size - plain)
    return let(F.slice(words, F.col("place") - F.col("readings.start") + 1, size), lambda own: let(places(own), lambda at: F.when(
        general(at) == (F.col("reading") == _LITERAL), F.when(general(at), F.lit(0).cast("bigint")).otherwise(F.xxhash64(at)))))


def find_items(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, plain: int = PLAIN) -> DataFrame:
    """Occurrences of benchmark items in documents, one row for each document and item.

    Columns: doc_id, text_key, item_id and n_words (the item's template words found in the
    longest occurrence). Items shorter than ``size`` words are sought whole. Windows of fewer
    than ``plain`` plain words are too general as templates and must match word for word.
    Null and empty texts hold nothing and match nothing;
    repeated rows give one row; columns other than the ids and texts play no part.
    """
    docs = docs.where("text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), tables.text_key(F.col("text")).alias("text_key"), "text")
    items = tables.written(benchmark.where("text is not null").select("item_id", slot_words(F.col("text")).alias("words"))
                           .distinct().withColumn("n", F.least(F.size("words"), F.lit(size))).where("n > 0"), "benchmark-items")
    common = common_starts(items)
    found = docs.sparkSession.createDataFrame([], "doc_id long, text_key long, item_id long, shift int, place int, n int")
    for n in sorted(r["n"] for r in items.select("n").distinct().collect()):  # at most size lengths
        sought = tables.written(windows(items.where(F.col("n") == n).select("item_id", "words"), n, common, True).select(
            "item_id", F.col("place").alias("item_place"), "reading", "template", agreed(n, plain).alias("item_slots"))
            .where("item_slots is not null"), "benchmark-windows")
        literally = not sought.where(F.col("reading") == _LITERAL).isEmpty()
        # Either reading of one text may agree with either of another; literal hashes meet only each other.
        sought = sought.withColumn("item_literal", F.col("reading") == _LITERAL).drop("reading")
        if sought.count() <= BROADCAST_WINDOWS:
            sought = F.broadcast(sought)
        own = windows(docs.select("doc_id", "text_key", slot_words(F.col("text")).alias("words")), n, common, literally)
        own = own.join(sought, "template").where((F.col("reading") == _LITERAL) == F.col("item_literal"))
        # Generated columns don't become join keys, so slots are compared only where templates are equal.
        own = own.select("doc_id", "text_key", "item_id", "place", "item_place", "item_slots", F.explode(F.array(agreed(n, plain))).alias("slots"))
        found = found.union(own.where("slots = item_slots").select(
            "doc_id", "text_key", "item_id", (F.col("place") - F.col("item_place")).alias("shift"), "place", F.lit(n)))
    return (found.groupBy("doc_id", "text_key", "item_id", "shift").agg((F.max("place") - F.min("place") + F.max("n")).alias("n_words"))
            .groupBy("doc_id", "text_key", "item_id").agg(F.max("n_words").alias("n_words")))


def without_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with all their columns, without documents that hold a benchmark item."""
    found = find_items(docs, benchmark).select(F.col("doc_id").alias("_item_doc"), F.col("text_key").alias("_item_key")).distinct()
    return docs.join(found, (tables.text_key(docs["text"]) == found["_item_key"])
                     & F.equal_null(docs["doc_id"].cast("long"), found["_item_doc"]), "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items: doc_id, item_id, n_words."""
    found = find_items(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "benchmark"))
    return found.drop("text_key")
