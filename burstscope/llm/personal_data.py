"""Personal data: patterns of direct identifiers, and the terms in their documents that give them away.

Direct identifiers (e-mail and IP addresses, card and phone numbers) are found by pattern.
Other words can disclose them too: a term that occurs almost only in the documents of one
identifier tells a reader which identifier was removed. Following the information-theoretic view, the
information an identifier ``e`` holds is ``-log P(e)``, and a term ``t`` discloses the share
``log(P(e|t) / P(e)) / -log P(e)`` of it, estimated from the whole corpus. Terms above a
threshold are replaced by a general placeholder as the identifier is. Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstscope.llm.arrays import let, running_max, running_sum
from burstscope.llm.components import connected_components
from burstscope.llm.tables import store

#: Kinds in the order used for spans that start together. Each pattern finds the leftmost
#: longest runs; possessive quantifiers and the conditions before a match only keep the
#: matcher from trying starts inside a run that already failed.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
KINDS = (*PATTERNS, TERM)
_NEEDED = {"email": "@", "ip": ".", "phone": "+"}
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_WORD = r"[\p{L}\p{N}]++(?:['_-][\p{L}\p{N}]++)*+"
_NO_SPANS = "array<struct<start:int,kind:int,end:int>>"
#: Two texts count as copies if all hashes of one band agree: nearly certain if they share 80 % of
#: their word pairs, and rare below 30 %.
_BANDS, _HASHES_IN_BAND = 10, 4


def _luhn(digits: Column) -> Column:
    from_right = F.split(F.reverse(digits), "")
    doubled = F.transform(from_right, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.substring(F.lit("0246813579"), d.cast("int") + 1, F.lit(1)).cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z")
    if kind == "card":
        digits = F.translate(match, " -", "")
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(F.translate(match, "+ ().-", "")).between(10, 15)
    return F.lit(True)


def _located(text: Column, pattern: str) -> Column:
    """``array<struct<start, end, match, before, after>>`` of a pattern's matches in a text.

    Splitting a text at a pattern gives the stretches between its matches, so running totals
    of both lengths are the positions.
    """

    def place(found: Column) -> Column:
        lengths = F.transform(found["m"], lambda m, i: F.length(found["gap"][i]) + F.length(m))
        return let(
            running_sum(lengths),
            lambda ends: F.transform(
                found["m"],
                lambda m, i: F.struct(
                    (ends[i] - F.length(m)).alias("start"), ends[i].alias("end"), m.alias("match"),
                    found["gap"][i].alias("before"), found["gap"][i + 1].alias("after"),
                ),
            ),
        )

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = let(matches, lambda m: F.when(F.size(m) > 0, F.struct(m.alias("m"), F.split(text, pattern, -1).alias("gap"))))
    return let(found, lambda x: F.when(x.isNotNull(), place(x)))


def _identifiers(text: Column, kind: str) -> Column:
    located = F.filter(_located(text, PATTERNS[kind]), lambda x: _valid(kind, x["match"]))
    return F.when(text.contains(_NEEDED[kind]), located) if kind in _NEEDED else located


def _spans(identifiers: dict[str, Column]) -> Column:
    """All spans as ``array<struct<start, kind, end>>`` in text order; ``kind`` indexes KINDS."""
    none = F.array().cast(_NO_SPANS)
    each = [F.coalesce(_plain(found, KINDS.index(kind)), none) for kind, found in identifiers.items()]
    return F.sort_array(F.concat(*each))


def _plain(found: Column, kind: int) -> Column:
    return F.transform(found, lambda x: F.struct(x["start"].alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end")))


def identifier_spans(text: Column) -> Column:
    """Direct identifiers of a text (null: none) as ``array<struct<start, kind, end>>``, in code points."""
    safe = F.coalesce(text, F.lit(""))
    return _spans({kind: _identifiers(safe, kind) for kind in PATTERNS})


def _words(text: Column) -> Column:
    """The lower-cased words of a text in order; each is lowered alone, so its place does not matter."""
    return F.split(F.lower(F.array_join(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), "\n")), "\n")


def _copy_groups(texts: DataFrame) -> DataFrame:
    """``(text_hash, copy_group)``: texts that share most word pairs, directly or through others, share a group."""

    def bands(pairs: Column) -> Column:
        least = lambda seed: F.array_min(F.transform(pairs, lambda p: F.xxhash64(p, F.lit(seed))))
        seeds = [range(b * _HASHES_IN_BAND, (b + 1) * _HASHES_IN_BAND) for b in range(_BANDS)]
        return F.array(*[F.xxhash64(F.lit(b), *[least(n) for n in own]) for b, own in enumerate(seeds)])

    pairs = let(_words(F.col("text")), lambda words: F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1))))
    links = texts.select("text_hash", F.explode(let(pairs, bands)).alias("band"))
    roots = connected_components(links, "text_hash", "band").withColumnsRenamed({"node": "text_hash", "root": "copy_group"})
    return texts.select("text_hash").join(roots, "text_hash", "left").select("text_hash", F.coalesce("copy_group", "text_hash").alias("copy_group"))


def _identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row of ``docs``: ``id``, ``text_hash``, ``spans`` and distinct ``entities``, with the text where there are any."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = {kind: _identifiers(text, kind) for kind in PATTERNS}
    wide = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash"), *[c.alias(k) for k, c in found.items()])
    values = [F.coalesce(F.transform(k, lambda x: F.lower(x["match"])), F.array().cast("array<string>")) for k in PATTERNS]
    base = wide.select("id", "text_hash", _spans({k: F.col(k) for k in PATTERNS}).alias("spans"), F.array_distinct(F.concat(*values)).alias("entities"), "text")
    return store(base.withColumn("text", F.when(F.size("entities") > 0, F.col("text"))), "personal-data")


def _with_terms(spans: Column, text: Column, terms: Column) -> Column:
    """The given spans and, unless ``terms`` is null, those of the terms wherever else they stand in the text."""

    def places(x: Column) -> Column:
        inside = lambda w: F.exists(x["spans"], lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"]))
        told = F.filter(_located(x["text"], _WORD), lambda w: F.array_contains(x["terms"], F.lower(w["match"])) & ~inside(w))
        return F.sort_array(F.concat(x["spans"], _plain(told, KINDS.index(TERM))))

    return F.when(terms.isNull(), spans).otherwise(let(F.struct(spans.alias("spans"), text.alias("text"), terms.alias("terms")), places))


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    disclosure: float = 0.9,
    min_contexts: int = 3,
) -> DataFrame:
    """``(id, text_hash, spans)``: one row per input row, with identifiers and disclosing terms.

    ``spans`` is ``array<struct<start, kind, end>>`` in text order; ``kind`` indexes KINDS.
    A term is reported wherever it stands in a document that holds the identifier it
    discloses, and only if it shares ``min_contexts`` documents with it that are not copies
    or near copies of each other. Null texts have no spans.
    """
    base = _identified(docs, id_col, text_col)
    terms = store(disclosing_terms(docs, base, text_col, disclosure, min_contexts), "disclosing-terms")
    spans = _with_terms(F.col("spans"), F.col("text"), F.col("terms"))
    return base.join(terms, "text_hash", "left").select("id", "text_hash", spans.alias("spans"))


def disclosing_terms(docs: DataFrame, found: DataFrame, text_col: str, disclosure: float, min_contexts: int) -> DataFrame:
    """``(text_hash, terms)``: the terms of a text that disclose an identifier in it.

    They are those whose disclosed share of the identifier's information reaches
    ``disclosure``. ``found`` has the ``text`` and ``entities`` of each document with identifiers.
    """
    held = found.where(F.size("entities") > 0)
    copies = held.groupBy("text_hash").agg(F.count("*").alias("copies"), F.first("entities").alias("entities"))
    holders = store(copies.select("text_hash", "copies", F.explode("entities").alias("entity")), "identifier-texts")
    # Only identifiers in enough texts can have terms, and then only those in enough groups of copies.
    often = holders.groupBy("entity").agg(F.count("*").alias("texts"), F.sum("copies").alias("entity_documents")).where(F.col("texts") >= min_contexts)
    holders = holders.join(often.drop("texts"), "entity")
    texts = store(held.join(holders.select("text_hash").distinct(), "text_hash", "left_semi").select("text_hash", "text").dropDuplicates(["text_hash"]), "repeated-identifiers")
    holders = store(holders.join(_copy_groups(texts), "text_hash"), "identifier-copies")
    spread = holders.groupBy("entity").agg(F.countDistinct("copy_group").alias("contexts")).where(F.col("contexts") >= min_contexts)
    words = texts.select("text_hash", F.explode(F.array_distinct(_words(F.col("text")))).alias("term"))
    together = holders.join(spread.select("entity"), "entity").join(words, "text_hash")
    pairs = together.groupBy("entity", "term", "entity_documents").agg(F.countDistinct("copy_group").alias("contexts"), F.sum("copies").alias("together"))
    pairs = store(pairs.where(F.col("contexts") >= min_contexts), "identifier-terms")
    every = docs.select(F.explode(F.array_distinct(_words(F.coalesce(F.col(text_col), F.lit(""))))).alias("term"))
    documents = every.join(pairs.select("term").distinct(), "term").groupBy("term").agg(F.count("*").alias("documents"))
    total = docs.agg(F.count("*").alias("total"))
    information = F.log((F.col("total") + 1) / F.col("entity_documents"))
    left_over = F.log(F.greatest(F.col("documents") / F.col("together"), F.lit(1.0)))
    disclosing = (
        pairs.join(documents, "term").crossJoin(total)  # one row
        .where(1 - left_over / information >= disclosure)
        .select("entity", "term")
    )
    return together.join(disclosing, ["entity", "term"]).groupBy("text_hash").agg(F.collect_set("term").alias("terms"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each stretch of spans replaced by its kind, such as ``[EMAIL]``; null stays null."""
    labels = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])

    def rewrite(x: Column) -> Column:
        covered = running_max(F.transform(x["spans"], lambda s: s["end"]))
        return let(F.struct(x["spans"].alias("spans"), x["chars"].alias("chars"), covered.alias("covered")), join_parts)

    def join_parts(x: Column) -> Column:
        def part(s: Column, i: Column) -> Column:
            done = F.coalesce(F.get(x["covered"], i - 1), F.lit(0))
            kept = F.array_join(F.slice(x["chars"], done + 1, F.greatest(s["start"] - done, F.lit(0))), "")
            return F.concat(kept, F.when((s["end"] > done) & ((s["start"] >= done) | (i == 0)), labels[s["kind"]]).otherwise(""))

        done = F.element_at(x["covered"], -1)
        rest = F.array_join(F.slice(x["chars"], done + 1, F.size(x["chars"])), "")
        return F.concat(F.array_join(F.transform(x["spans"], part), ""), rest)

    both = F.struct(spans.alias("spans"), F.split(text, "").alias("chars"))
    return F.when(F.size(spans) > 0, let(both, rewrite)).otherwise(text)


def remove_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", disclosure: float = 0.9, min_contexts: int = 3
) -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced by placeholders; other columns as they were.

    The identifiers are found again while the texts are rewritten, which costs less than
    moving texts to where their spans are; only disclosing terms are joined, by text.
    """
    terms = disclosing_terms(docs, _identified(docs, id_col, text_col), text_col, disclosure, min_contexts)
    text = F.col(f"row.{text_col}")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("text_hash"))
    rows = rows.join(store(terms, "disclosing-terms"), "text_hash", "left")
    found = rows.select("row", _with_terms(identifier_spans(text), text, F.col("terms")).alias("spans"))
    return found.select(*[(redact(text, F.col("spans")) if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
