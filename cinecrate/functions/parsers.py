"""Native expressions that parse free-text money, dates and running times.

All work is done with Spark's regular-expression and cast functions, so the
parsing stays inside whole-stage code generation. Each function takes a
Spark SQL expression (usually a column from ``json_values.col``) and returns
Spark SQL text; ``F.expr`` turns the finished text into a Column. The patterns are Java
regular expressions; ``(?U)`` makes ``\\s`` and ``\\d`` Unicode-aware, so a
no-break space counts as white space, and ``(?d)`` makes ``.`` stop only at
``\\n``.
"""

from __future__ import annotations

from cinecrate.functions.json_values import lit

# Money forms.
# A range such as "$10-12 million" is collapsed to its upper end by replacing
# the span from the first "$" to the last dash not followed by a lower-case
# letter with "$".
MONEY_RANGE = r"\$.*[-—–](?![a-z])"
# Citation markers such as "[1]" and the white space after them.
CITATION = r"\[\d+\]\s*"
# "$21.5 million", "$1 billion", "$3 millon": a number scaled by a word.
MONEY_SCALED = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
# "$12,345,678" or "$4.500": digit groups, unless followed by " million"/" billion".
MONEY_GROUPED = r"\$\s*\d{1,3}(?:[,\.]\d{3})+(?!\s[mb]illion)"

# Release-date forms, tried leftmost first and, at one position, in this order.
MONTHS = ("January|February|March|April|May|June|July|August|September|"
          "October|November|December")
DATE_FORM_1 = rf"(?:{MONTHS})\s[123]\d,\s\d{{4}}"    # July 14, 1997
DATE_FORM_2 = r"\d{4}.[01]\d.[123]\d"                  # 1997-07-14, any separator
DATE_FORM_3 = rf"(?:{MONTHS})\s\d{{4}}"                # July 1997 -> first of month
DATE_FORM_4 = r"\d{4}"                                 # 1997 -> January 1
DATE_FORMS = (DATE_FORM_1, DATE_FORM_2, DATE_FORM_3, DATE_FORM_4)

# Running time: hours and optional minutes, or minutes alone.
DURATION = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"

_U = "(?Ud)"
_UI = "(?Uid)"


def _re(pattern: str, ignore_case: bool = False) -> str:
    """A SQL string literal holding a Java regular expression with the module's flags."""
    return lit((_UI if ignore_case else _U) + pattern)


def _full(pattern: str) -> str:
    return f"^(?:{pattern})$"


def collapse_ranges(text: str) -> str:
    """Keep the upper end of a money range (case-sensitive, single line)."""
    return f"regexp_replace({text}, {_re(MONEY_RANGE)}, {lit(chr(92) + '$')})"


def strip_citations(text: str) -> str:
    """Remove "[n]" citation markers and the white space after them."""
    return f"regexp_replace({text}, {_re(CITATION)}, '')"


def money_match(text: str) -> str:
    """The leftmost scaled or grouped amount in the text, scaled first at a tie ('' if none)."""
    return f"regexp_extract({text}, {_re(f'({MONEY_SCALED}|{MONEY_GROUPED})', True)}, 1)"


def money_value(amount: str) -> str:
    """Dollars from a matched amount; null when it is no accepted form.

    A scaled amount is its number times 10^6 or 10^9. A grouped amount loses
    "$", white space and commas and is read as a decimal, so "$4.500" is 4.5
    and a text with two dots is null.
    """
    scaled = _re(r"^\$\s*(\d+\.?\d*)\s*([mb])illi?on", True)
    number = f"regexp_extract({amount}, {scaled}, 1)"
    unit = f"lower(regexp_extract({amount}, {scaled}, 2))"
    digits = f"regexp_replace({amount}, {_re(r'[\$\s,]')}, '')"
    return (f"CASE WHEN {amount} IS NULL OR {amount} = '' THEN CAST(NULL AS DOUBLE) "
            f"WHEN {number} <> '' THEN try_cast({number} AS DOUBLE) * "
            f"CASE {unit} WHEN 'm' THEN 1e6 WHEN 'b' THEN 1e9 END "
            f"WHEN regexp_like({amount}, {_re('^' + MONEY_GROUPED, True)}) THEN "
            f"CASE WHEN length(regexp_replace({digits}, '[^.]', '')) <= 1 "
            f"THEN try_cast({digits} AS DOUBLE) END END")


def parse_money(text: str, strip_citation_marks: bool = False) -> str:
    """Dollars from free text: collapse ranges, optionally strip citations, match, scale."""
    cleaned = collapse_ranges(text)
    if strip_citation_marks:
        cleaned = strip_citations(cleaned)
    return money_value(money_match(cleaned))


def money_form_flags(text: str) -> tuple[str, str]:
    """Whether the text contains a scaled and a grouped amount, ignoring case."""
    return (f"regexp_like({text}, {_re(MONEY_SCALED, True)})",
            f"regexp_like({text}, {_re(MONEY_GROUPED, True)})")


def date_match(text: str) -> str:
    """The leftmost date form match ('' if none); at one position the lower form wins."""
    return f"regexp_extract({text}, {_re('(' + '|'.join(DATE_FORMS) + ')')}, 1)"


def date_value(matched: str) -> str:
    """The date a matched form stands for; null for impossible dates."""
    spaced = f"regexp_replace({matched}, {_re(r'\s')}, ' ')"
    form2 = (f"concat_ws('-', substring({matched}, 1, 4), substring({matched}, 6, 2), "
             f"substring({matched}, 9, 2))")
    return (f"CASE WHEN regexp_like({matched}, {_re(_full(DATE_FORM_1))}) "
            f"THEN try_to_date({spaced}, 'MMMM d, yyyy') "
            f"WHEN regexp_like({matched}, {_re(_full(DATE_FORM_2))}) THEN try_to_date({form2}, 'yyyy-MM-dd') "
            f"WHEN regexp_like({matched}, {_re(_full(DATE_FORM_3))}) "
            f"THEN try_to_date(concat('1 ', {spaced}), 'd MMMM yyyy') "
            f"WHEN regexp_like({matched}, {_re(_full(DATE_FORM_4))}) "
            f"THEN try_to_date(concat({matched}, '-01-01'), 'yyyy-MM-dd') END")


def parse_release_date(text: str) -> str:
    """A date from free text using the four accepted forms (case-sensitive)."""
    return date_value(date_match(text))


def date_form_flags(text: str) -> list[str]:
    """Whether the text contains each of the four date forms anywhere."""
    return [f"regexp_like({text}, {_re(form)})" for form in DATE_FORMS]


def _group_number(text: str, idx: int) -> str:
    return f"coalesce(try_cast(regexp_extract({text}, {_re(DURATION)}, {idx}) AS DOUBLE), 0D)"


def parse_minutes(text: str) -> str:
    """Minutes from a running-time text; no match gives 0, null stays null.

    The minutes-only group wins unless it is 0; otherwise hours times 60 plus
    the minutes after the hours.
    """
    hours, after, minutes = (_group_number(text, i) for i in (1, 2, 3))
    return (f"CASE WHEN {text} IS NULL THEN CAST(NULL AS DOUBLE) WHEN {minutes} <> 0 THEN {minutes} "
            f"ELSE {hours} * 60 + {after} END")


IMDB_ID = r"tt[0-9]{7}"


def extract_imdb_id(text: str) -> str:
    """The first "tt" plus seven ASCII digits in the text; null if none."""
    return f"regexp_substr({text}, {lit(IMDB_ID)})"


def epoch_to_timestamp(seconds: str) -> str:
    """Unix seconds to a zone-less UTC wall-clock time, whatever the session zone."""
    return f"timestampadd(SECOND, {seconds}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
