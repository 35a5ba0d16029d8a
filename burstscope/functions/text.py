"""Text tests and tokenization as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of two or more Unicode letters, numbers or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Blank text: only Unicode space separators (category Zs), such as U+0020, U+00A0
# and U+3000. A tab or a newline is text under this rule.
_ZS_ONLY = r"\A\p{Zs}*\z"

# Blank for interactive scoring: nothing but white space in the broad sense, tabs,
# newlines, line and paragraph separators and the other control spaces included.
_WHITESPACE_ONLY = r"\A[\p{Z}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]*\z"

# The 318-word English stop list of the Glasgow Information Retrieval Group, as
# used by common TF-IDF vectorizers, in alphabetical order.
ENGLISH_STOP_WORDS: tuple[str, ...] = (
    "a", "about", "above", "across", "after", "afterwards", "again", "against",
    "all", "almost", "alone", "along", "already", "also", "although", "always",
    "am", "among", "amongst", "amoungst", "amount", "an", "and", "another",
    "any", "anyhow", "anyone", "anything", "anyway", "anywhere", "are",
    "around", "as", "at", "back", "be", "became", "because", "become",
    "becomes", "becoming", "been", "before", "beforehand", "behind", "being",
    "below", "beside", "besides", "between", "beyond", "bill", "both",
    "bottom", "but", "by", "call", "can", "cannot", "cant", "co", "con",
    "could", "couldnt", "cry", "de", "describe", "detail", "do", "done",
    "down", "due", "during", "each", "eg", "eight", "either", "eleven", "else",
    "elsewhere", "empty", "enough", "etc", "even", "ever", "every", "everyone",
    "everything", "everywhere", "except", "few", "fifteen", "fifty", "fill",
    "find", "fire", "first", "five", "for", "former", "formerly", "forty",
    "found", "four", "from", "front", "full", "further", "get", "give", "go",
    "had", "has", "hasnt", "have", "he", "hence", "her", "here", "hereafter",
    "hereby", "herein", "hereupon", "hers", "herself", "him", "himself", "his",
    "how", "however", "hundred", "i", "ie", "if", "in", "inc", "indeed",
    "interest", "into", "is", "it", "its", "itself", "keep", "last", "latter",
    "latterly", "least", "less", "ltd", "made", "many", "may", "me",
    "meanwhile", "might", "mill", "mine", "more", "moreover", "most", "mostly",
    "move", "much", "must", "my", "myself", "name", "namely", "neither",
    "never", "nevertheless", "next", "nine", "no", "nobody", "none", "noone",
    "nor", "not", "nothing", "now", "nowhere", "of", "off", "often", "on",
    "once", "one", "only", "onto", "or", "other", "others", "otherwise", "our",
    "ours", "ourselves", "out", "over", "own", "part", "per", "perhaps",
    "please", "put", "rather", "re", "same", "see", "seem", "seemed",
    "seeming", "seems", "serious", "several", "she", "should", "show", "side",
    "since", "sincere", "six", "sixty", "so", "some", "somehow", "someone",
    "something", "sometime", "sometimes", "somewhere", "still", "such",
    "system", "take", "ten", "than", "that", "the", "their", "them",
    "themselves", "then", "thence", "there", "thereafter", "thereby",
    "therefore", "therein", "thereupon", "these", "they", "thick", "thin",
    "third", "this", "those", "though", "three", "through", "throughout",
    "thru", "thus", "to", "together", "too", "top", "toward", "towards",
    "twelve", "twenty", "two", "un", "under", "until", "up", "upon", "us",
    "very", "via", "was", "we", "well", "were", "what", "whatever", "when",
    "whence", "whenever", "where", "whereafter", "whereas", "whereby",
    "wherein", "whereupon", "wherever", "whether", "which", "while", "whither",
    "who", "whoever", "whole", "whom", "whose", "why", "will", "with",
    "within", "without", "would", "yet", "you", "your", "yours", "yourself",
    "yourselves",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text: Column | str) -> Column:
    """True for null text or text made only of Unicode space separators (Zs)."""
    t = _col(text)
    return t.isNull() | t.rlike(_ZS_ONLY)


def is_blank_or_whitespace(text: Column | str) -> Column:
    """True for null text or text made only of white space, tabs and newlines included."""
    t = _col(text)
    return t.isNull() | t.rlike(_WHITESPACE_ONLY)


def char_length(text: Column | str) -> Column:
    """Length in Unicode code points (an emoji counts one)."""
    return F.char_length(_col(text))


def lower_unicode(text: Column | str) -> Column:
    """Unicode lower-case mapping."""
    return F.lower(_col(text))


def word_tokens(text: Column | str, stop_words: tuple[str, ...] | list[str] | None = ENGLISH_STOP_WORDS) -> Column:
    """Lower-cased word tokens in text order, repeats kept, stop words removed.

    A null text gives an empty array, so that every row keeps a token list.
    """
    tokens = F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)
    tokens = F.coalesce(tokens, F.array().cast("array<string>"))
    if stop_words:
        stop = sorted(set(stop_words))
        # A long literal list becomes a hash-set lookup in the optimizer.
        tokens = F.filter(tokens, lambda t: ~t.isin(*stop))
    return tokens
