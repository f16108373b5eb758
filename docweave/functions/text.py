"""Token pattern, case folding and stop-word lists of the ru_en analyzer.

All of it runs as built-in Spark expressions, so tokenizing stays inside
whole-stage code generation; only the two stemmers are Python, and they run
on distinct vocabulary terms (see ``docweave.operators.analysis``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: letters, marks, digits and underscores, optionally joined by an
# apostrophe or a dot (captain's, u.s.a, 3.5). Nothing that follows could make a
# shorter match succeed, so the parts never give back (which a long token would
# need deep recursion for).
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}_]++(?:['’.][\p{L}\p{M}\p{N}_]++)*+"

# Longest token; longer ones are cut into pieces of this many characters.
MAX_TOKEN_LENGTH = 255

# English stop words of the analyzer (33 words).
ENGLISH_STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such that the their "
    "then there these they this to was will with"
).split()

# Russian stop words of the analyzer: the Snowball Russian stop-word list.
RUSSIAN_STOP_WORDS = (
    "и в во не что он на я с со как а то все она так его но да ты к у же вы за бы по "
    "только ее мне было вот от меня еще нет о из ему теперь когда даже ну вдруг ли если "
    "уже или ни быть был него до вас нибудь опять уж вам сказал ведь там потом себя ничего "
    "ей может они тут где есть надо ней для мы тебя их чем была сам чтоб без будто человек "
    "чего раз тоже себе под жизнь будет ж тогда кто этот говорил того потому этого какой "
    "совсем ним здесь этом один почти мой тем чтобы нее кажется сейчас были куда зачем "
    "сказать всех никогда сегодня можно при наконец два об другой хоть после над больше "
    "тот через эти нас про всего них какая много разве сказала три эту моя впрочем хорошо "
    "свою этой перед иногда лучше чуть том нельзя такой им более всегда конечно всю между"
).split()

# Possessive ending removed after stemming (straight or curly apostrophe).
POSSESSIVE_PATTERN = "['’]s$"


def simple_lower(text: Column) -> Column:
    """Lower-case code point by code point.

    Spark's ``lower`` applies the full Unicode mapping, which turns İ into two
    code points and a word-final Σ into ς; mapping those two first to their
    simple lower-case forms leaves the per-code-point mapping.
    """
    return F.lower(F.translate(text, "İΣ", "iσ"))


def tokens_of(text: Column) -> Column:
    """The analyzer's tokens of a text, lower-cased, long tokens cut to pieces."""
    found = F.regexp_extract_all(simple_lower(text), F.lit(TOKEN_PATTERN), 0)
    n = MAX_TOKEN_LENGTH
    return F.flatten(
        F.transform(
            found,
            lambda t: F.transform(
                F.sequence(F.lit(0), F.floor((F.char_length(t) - 1) / n).cast("int")),
                lambda i: t.substr(i * n + 1, F.lit(n)),
            ),
        )
    )
