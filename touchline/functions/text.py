"""Text cleaning and whole-word matching."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, expr, lit

# Characters with the Unicode White_Space property. Spark's `trim` only removes U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_WORD_CHARACTERS = r"\p{L}\p{Nd}_"
# The first alternative is only an ASCII fast path: Unicode classes are slow to match.
_WORD_PATTERN = rf"(?:[a-z]++|[{_WORD_CHARACTERS}])++"


def strip(text: str) -> Column:
    """Remove leading and trailing Unicode whitespace from `text`."""
    return btrim(expr(text), lit(WHITE_SPACE))


def headline_text(title: str = "title", description: str = "description") -> str:
    """Return SQL that concatenates an article's title and description, separated by a space."""
    return f"concat({title}, ' ', coalesce({description}, ''))"


def distinct_words(text: str) -> str:
    """Return SQL for the distinct words (runs of letters, digits and underscores) in `text`."""
    return f"array_distinct(regexp_extract_all({text}, r'{_WORD_PATTERN}', 0))"


def contains_phrase(text: str, phrase: str) -> str:
    """Return SQL that tests whether `text` contains `phrase` as a whole-word match. Both must be lowercase.

    Avoids compiling a regex per phrase. Most matches are space-delimited, so that case is checked first.
    Otherwise, both strings get an `A` at every possible word start and a `Z` at every possible word end,
    and a substring check is enough. Uppercase markers are safe because they cannot occur in lowercase text.
    """

    def mark_word_boundaries(value: str) -> str:
        return f"concat('A', regexp_replace({value}, r'[^{_WORD_CHARACTERS}]', 'Z$0A'), 'Z')"

    space_delimited_match = (
        f"contains(concat(' ', {text}, ' '), concat(' ', {phrase}, ' '))"
    )
    return f"(contains({text}, {phrase}) AND ({space_delimited_match} OR contains({mark_word_boundaries(text)}, {mark_word_boundaries(phrase)})))"
