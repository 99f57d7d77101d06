"""Find personal data, and the words around it that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Removing those alone can leave words that identify the same person. How much a word
discloses follows from the corpus: the pointwise mutual information of a word and a
protected value, as a share of the value's own information content, is 1 when the word
occurs only where the value does. Words that disclose enough are removed from the documents with the
value, or generalised if they disclose less. Any rare word of a document shares all its few documents with an address in
it, so a word needs evidence: several such documents, or the form of a name. The domains of e-mail
addresses count as values too.

Everything runs as built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.tables import packed, stored

KINDS = ("email", "ip", "card", "phone")
#: Each start of a match is either where the last one ended or not inside a run that would have matched earlier; repeats are possessive. Both keep long runs from being scanned again and again.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
WORD = r"\p{L}++"
#: Words that may disclose a value: under four letters only names, which have a capital or a script without case.
NAME_LIKE = r"^(?:\p{L}{4}|[\p{Lu}\p{Lt}\p{Lo}])"
#: A name has a capital where no sentence or line begins, or opens the text.
NAME = r"(?<!\p{L})(?<![.!?\n]\s{0,3})[\p{Lu}\p{Lt}\p{Lo}]\p{L}*+"
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def match_spans(text: Column, pattern: str) -> Column:
    """All matches in a text as an array of ``start``, ``end`` (code points, end exclusive) and ``value``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(pair["value"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span))).alias("spans"))

    walked = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(F.size(found) > 0, walked).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def worth(digit: Column, place: Column) -> Column:
        n = digit.cast("int") * (place % 2 + 1)
        return F.when(n > 9, n - 9).otherwise(n)

    return F.aggregate(F.transform(F.split(F.reverse(_digits(value)), ""), worth), F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


_VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$"),
    "card": _passes_luhn,
    "phone": lambda v: F.length(_digits(v)).between(10, 15),
}


def base_spans(text: Column) -> Column:
    """Personal data of a text by start and kind: array of ``start``, ``kind`` (place in ``KINDS``), ``end``, ``value``."""

    def of_kind(n: int, kind: str) -> Column:
        valid = F.filter(match_spans(text, PATTERNS[kind]), lambda s: _VALID[kind](s["value"]))
        return F.transform(valid, lambda s: F.struct(s["start"].alias("start"), F.lit(n).alias("kind"), s["end"].alias("end"), s["value"].alias("value")))

    return F.array_sort(F.concat(*[of_kind(n, kind) for n, kind in enumerate(KINDS)]))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _without_addresses(text: Column) -> Column:
    """The text with spaces in place of each e-mail address, so that parts of addresses are no words."""
    pairs = F.arrays_zip(F.split(text, PATTERNS["email"], -1).alias("gap"), F.regexp_extract_all(text, F.lit(PATTERNS["email"]), F.lit(0)).alias("value"))
    return F.array_join(F.transform(pairs, lambda p: F.concat(p["gap"], F.repeat(F.lit(" "), F.coalesce(F.length(p["value"]), F.lit(0))))), "")


def word_disclosure(both: Column, with_word: Column, with_value: Column, n_docs: int) -> Column:
    """How much of a value's information a word gives away: 1 if the word occurs only with the value, 0 if it tells nothing."""
    return F.try_divide(F.log(F.lit(n_docs) / with_value) + F.log(both / with_word), F.log(F.lit(n_docs) / with_value))


def _disclosing_words(found: DataFrame, docs: DataFrame, min_documents: int, generalise_from: float, remove_from: float) -> DataFrame:
    """Words that disclose a value of their document: ``row``, ``word`` and ``kind`` (4: generalise, 5: remove)."""
    domains = F.transform(F.filter("base", lambda b: b["kind"] == 0), lambda b: F.struct(b["kind"].alias("kind"), F.regexp_extract(F.lower(b["value"]), "@.*", 0).alias("value")))
    own = F.transform("base", lambda b: F.struct(b["kind"].alias("kind"), F.lower(b["value"]).alias("value")))
    judged = F.array_distinct(F.transform(F.filter(_words(F.col("text")), lambda w: w.rlike(NAME_LIKE)), F.lower))
    names = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(NAME), F.lit(0)), F.lower))

    def listed_as(words: Column, named: bool) -> Column:
        return F.transform(words, lambda w: F.struct(w.alias("word"), F.lit(named).alias("named")))

    entries = F.concat(listed_as(F.array_except("judged", "names"), False), listed_as(F.array_intersect("judged", "names"), True))

    n_docs = found.count()
    counts = docs.select(F.explode(F.array_distinct(F.transform(F.array_distinct(_words(F.col("text"))), F.lower))).alias("word")).groupBy("word").agg(F.count("*").alias("with_word"))
    listed = found.where(F.size("base") > 0).withColumn("text", _without_addresses(F.col("text")))
    words = listed.select("row", judged.alias("judged"), names.alias("names")).select("row", F.inline(entries))
    near = words.groupBy("word").agg(F.count("*").alias("with_any"), F.max("named").alias("named"))
    # A word that occurs mostly without any value can't disclose one, and most words end here.
    least = n_docs ** (generalise_from - 1) if n_docs else 1.0
    near = near.where(F.col("named") | (F.col("with_any") >= min_documents)).join(counts, "word").where(F.col("with_any") >= F.col("with_word") * least)
    words = words.join(near.select("word", "with_word"), "word")

    # Values that occur in the same documents say the same about every word, so they count as one.
    held = listed.select("row", F.explode(F.array_distinct(F.concat(own, domains))).alias("value"))
    groups = held.groupBy("value").agg(F.count("*").alias("with_value"), F.bit_xor(F.xxhash64("row")).alias("places"))
    held = held.join(groups, "value").select("row", "with_value", "places").distinct()

    pairs = stored(words.join(held, "row"), "words-with-values")
    kinds = pairs.groupBy("word", "with_word", "with_value", "places").agg(F.count("*").alias("both"), F.max("named").alias("named"))
    share = word_disclosure(F.col("both"), F.col("with_word"), F.col("with_value"), n_docs)
    often = F.col("both") >= min_documents
    kind = F.when(often & (share >= remove_from), len(KINDS) + 1).when((often | F.col("named")) & (share >= generalise_from), len(KINDS))
    kinds = kinds.select("word", "with_value", "places", kind.alias("kind")).where("kind IS NOT NULL")
    return pairs.join(kinds, ["word", "with_value", "places"]).groupBy("row", "word").agg(F.max("kind").alias("kind"))


def _marked_places(found: DataFrame, marks: DataFrame) -> DataFrame:
    """All places of the marked words of each document: ``row`` and ``places``, an array of ``start``, ``kind``, ``end``."""
    text = _without_addresses(F.col("text"))
    pairs = F.arrays_zip(F.split(text, WORD, -1).alias("gap"), _words(text).alias("word"))
    words = found.join(marks.select("row").distinct(), "row", "left_semi").select("row", F.posexplode(pairs).alias("at", "pair"))
    words = words.select("row", "at", F.length("pair.gap").alias("gap"), F.coalesce(F.length("pair.word"), F.lit(0)).alias("length"), F.lower("pair.word").alias("word"))
    end = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("row").orderBy("at")).cast("int")
    placed = words.withColumn("end", end).join(marks, ["row", "word"])
    span = F.struct((F.col("end") - F.col("length")).alias("start"), F.col("kind").cast("int").alias("kind"), "end")
    return placed.groupBy("row").agg(F.collect_list(span).alias("places"))


def find_personal_data(docs: DataFrame, min_documents: int = 3, generalise_from: float = 0.8, remove_from: float = 0.95) -> DataFrame:
    """Spans of personal data in each document, and of the words that disclose it.

    A word is judged by the documents that it shares with a value or with the domain of an e-mail
    address, wherever it stands in them. It is generalised from a disclosed share (``word_disclosure``) of
    ``generalise_from`` on, and removed from ``remove_from`` on, in all its places in the documents that hold the
    value. If they share fewer than ``min_documents``, it must have the form of a name in one of them, and is
    generalised at most. Returns one row per row of ``docs``: ``doc_id`` and ``spans``, an array of
    ``start``, ``kind``, ``end`` in order (code points, end exclusive; kinds count through ``KINDS``, then
    ``general`` and ``removed``). A null or empty text has none, repeated rows count as documents of their own, and
    an empty table gives no rows; other columns are ignored.
    """
    source = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = source.withColumn("base", base_spans(F.col("text")))
    found = found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "base", F.when(F.size("base") > 0, F.col("text")).alias("text"))
    found = stored(found, "personal-data")
    marks = stored(_disclosing_words(found, source, min_documents, generalise_from, remove_from), "disclosing-words")
    base = F.transform("base", lambda b: F.struct(b["start"].alias("start"), b["kind"].alias("kind"), b["end"].alias("end")))
    spans = F.array_sort(F.concat(base, F.coalesce("places", F.array().cast(_SPANS))))
    return found.select("row", "doc_id", "base").join(_marked_places(found, marks), "row", "left").select("doc_id", spans.alias("spans"))


def remove_personal_data(docs: DataFrame, **settings: float) -> DataFrame:
    """The documents with personal data and disclosing words replaced by their kind, such as ``[EMAIL]``.

    Removed words leave nothing. All columns are returned, null and empty texts as they are; see ``find_personal_data`` for ``settings``.
    """
    spans = find_personal_data(docs, **settings).dropDuplicates(["doc_id"])
    rows = packed(docs).join(spans, "doc_id", "left")
    marks = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS], F.lit("[WORD]"), F.lit(""))

    def put(done: Column, s: Column) -> Column:
        gap = F.substring("text", done["at"] + 1, s["start"] - done["at"])
        after = F.struct(s["end"].alias("at"), F.concat(done["out"], gap, F.element_at(marks, s["kind"] + 1)).alias("out"))
        longer = F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out"))
        return F.when(s["start"] >= done["at"], after).otherwise(longer)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    text = F.aggregate("spans", start, put, lambda done: F.concat(done["out"], F.substring("text", done["at"] + 1, F.length("text"))))
    text = F.when(F.size("spans") > 0, text).otherwise(F.col("text"))
    return rows.withColumn("clean", text).select(*[(F.col("clean") if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])
