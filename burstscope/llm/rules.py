"""Quality rules: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from burstscope.llm.arrays import let

_WHITE = r"[\x20\x09-\x0D]+"

#: Common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the and of to in is that for it with as was on are by this be at from or an a "
    "der die das und ist von zu den mit nicht ein eine auf für im dem des sich als auch "
    "le la les de des et est un une que qui dans pour pas au du en sur ce par plus "
    "el los las y es del se por con para una su lo como al que no un"
).split()


@dataclass(frozen=True)
class Rule:
    """A measure divided by another must lie within the bounds; a missing bound allows any value."""

    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


#: Texts that break one of these are not worth reading at all.
BASE_RULES = (Rule("n_words", least=50), Rule("n_repeat_words", per="n_words", most=0.5))
#: Signs of markup, tables, word lists and boilerplate.
RULES = (
    Rule("word_chars", per="n_words", least=2, most=15),
    Rule("n_symbols", per="n_words", most=0.1),
    Rule("n_stop_words", per="n_words", least=0.06),
    Rule("n_dup_lines", per="n_lines", most=0.3),
)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found at least twice.

    Sorting the windows' hashes with their places brings equal windows together; the places
    of repeated ones, back in text order, each add the words that the next does not cover.
    """

    def spread(places: Column) -> Column:
        new = F.transform(places, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - at, F.lit(3))))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    def repeated(windows: Column) -> Column:
        def same(window: Column, other: Column) -> Column:
            return F.coalesce(F.get(windows, other)["hash"] == window["hash"], F.lit(False))

        found = F.filter(windows, lambda w, i: same(w, i - 1) | same(w, i + 1))
        return let(F.sort_array(F.transform(found, lambda w: w["at"])), spread)

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    windows = F.transform(starts, lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("hash"), i.alias("at")))
    return F.when(F.size(words) > 3, let(F.sort_array(windows), repeated)).otherwise(0)


def measures(text: Column) -> Column:
    """Counts of a text's words, their characters, symbols, stop words, lines and repetitions.

    Words are runs of anything but ASCII white space; lines count if they hold a word. A
    null text counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, _WHITE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))

    def count(x: Column) -> Column:
        stop = F.size(F.filter(x["words"], lambda w: F.lower(w).isin(STOP_WORDS)))
        return F.struct(
            F.size(x["words"]).cast("long").alias("n_words"),
            F.length(F.array_join(x["words"], "")).cast("long").alias("word_chars"),
            symbols.cast("long").alias("n_symbols"),
            (F.size(x["lines"]) - F.size(F.array_distinct(x["lines"]))).cast("long").alias("n_dup_lines"),
            let(x["words"], _repeated_words).cast("long").alias("n_repeat_words"),
            stop.cast("long").alias("n_stop_words"),
            F.size(x["lines"]).cast("long").alias("n_lines"),
        )

    return let(F.struct(words.alias("words"), lines.alias("lines")), count)


def breaks(counted: Column, rules: tuple[Rule, ...]) -> Column:
    """Whether the measures break any of the rules. Bounds of a ratio are compared by product."""
    broken = F.lit(False)
    for rule in rules:
        value, unit = counted[rule.measure], counted[rule.per] if rule.per else F.lit(1)
        if rule.least is not None:
            broken = broken | (value < rule.least * unit)
        if rule.most is not None:
            broken = broken | (value > rule.most * unit)
    return broken
