"""Review text: tokenizing, stop words and the keyword label.

Tokens follow Spark ML's ``Tokenizer``: the text is lower-cased and split at
every single whitespace character, so adjacent whitespace yields empty tokens,
trailing empty tokens are dropped, punctuation and markup stay inside tokens,
and text made only of whitespace has no tokens.  Everything here is a built-in
Column expression, so it runs inside whole-stage code generation with no
Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six characters Java's \s matches: space, tab, LF, VT, FF, CR.
# The no-break space is deliberately not among them.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

POSITIVE_KEYWORD = "good"
DEFAULT_KEYWORDS = ["good", "great", "bad", "boring", "excellent", "awful"]


# The default English stop-word list of Spark ML's StopWordsRemover (181 words,
# lower case, in its own order).  It contains "no", "nor" and "not" but not
# "good"; a test checks that it equals the installed Spark's list.
ENGLISH_STOP_WORDS = tuple("""
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself
she her hers herself it its itself they them their theirs themselves what which who whom
this that these those am is are was were be been being have has had having do does did doing
a an the and but if or because as until while of at by for with about against between into
through during before after above below to from up down in out on off over under again
further then once here there when where why how all any both each few more most other some
such no nor not only own same so than too very s t can will just don should now i'll you'll
he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're
they're i've we've you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't
doesn't didn't won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's
how's let's ought that's there's what's when's where's who's why's would
""".split())


def english_stop_words() -> tuple[str, ...]:
    """The English stop words the review reports remove."""
    return ENGLISH_STOP_WORDS


def tokenize(text: Column) -> Column:
    """Lower-case and split at each whitespace character.

    NULL text gives NULL, whitespace-only text gives ``[]`` and ``''`` gives
    ``['']``; inner and leading empty tokens are kept, trailing ones dropped.
    """
    lowered = F.lower(text)
    trimmed = F.regexp_replace(lowered, WHITESPACE_CLASS + r"+\z", "")
    return (F.when(text.isNull(), F.lit(None))
            .when(text.rlike(r"\A" + WHITESPACE_CLASS + r"+\z"), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, WHITESPACE_CLASS, -1)))


def token_count(tokens: Column) -> Column:
    """Number of tokens, empty ones included; NULL for NULL tokens."""
    return F.when(tokens.isNotNull(), F.size(tokens).cast("int"))


def is_stop_word(token: Column, stop_words=None) -> Column:
    """True for a stop word, compared ignoring case.

    A literal list this long is planned as a hash-set lookup (InSet), so the
    test costs the same whatever the list's length.
    """
    return F.lower(token).isin(list(stop_words or english_stop_words()))


def remove_stop_words(tokens: Column, stop_words=None) -> Column:
    """Drop stop words (compared ignoring case), keeping order, duplicates and ''."""
    return F.filter(tokens, lambda w: ~is_stop_word(w, stop_words))


def contains_keyword(text: Column, keyword: str = POSITIVE_KEYWORD) -> Column:
    """True when some whitespace-separated token of the lower-cased text equals keyword.

    Dropping stop words or trailing empty tokens cannot change whether a
    non-empty, non-stop-word keyword is present, so the test runs on the plain
    split and stays a single codegen'd expression.  NULL text gives false.
    """
    if not keyword or keyword != keyword.lower() or any(c.isspace() for c in keyword):
        raise ValueError("keyword must be a non-empty lower-case word")
    return F.coalesce(
        F.array_contains(F.split(F.lower(text), WHITESPACE_CLASS, -1), F.lit(keyword)),
        F.lit(False))


def positive_label(text: Column, keyword: str = POSITIVE_KEYWORD) -> Column:
    """The classifier's label: the string '1' when the keyword occurs, else '0'."""
    return F.when(contains_keyword(text, keyword), F.lit("1")).otherwise(F.lit("0"))


def words(text: Column) -> Column:
    """Non-empty, non-stop-word tokens: the vocabulary of a review."""
    return F.filter(tokenize(text), lambda w: (w != F.lit("")) & ~is_stop_word(w))


def is_word(token: Column) -> Column:
    """True for a token that belongs to the vocabulary: non-empty and not a stop word."""
    return (token != F.lit("")) & ~is_stop_word(token)
