"""Rule presets for the retail cleaning and scoring jobs.

Every operator takes its rules as arguments; the values below are the
defaults for the gift-ware shop exports the library was built for.  They are
plain data so that another shop can pass its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Characters stripped from both ends of text fields: the Unicode White_Space
# set plus the four information separators U+001C..U+001F, which Python's
# str.strip() also removes.
OUTER_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Case-sensitive literal replacements applied to descriptions, in this order.
DESCRIPTION_REPLACEMENTS: tuple[tuple[str, str], ...] = (
    ("x40cm", "X40CM"),
    ("x45cm", "X45CM"),
    ("x30CM", "X30CM"),
    ("x30cm", "X30CM"),
    ("TRADITIONAl", "TRADITIONAL"),
    ("No", "NO"),
)

# Labels that may never win a stock code: (label, stock code or None for any code).
WINNER_EXCLUSIONS: tuple[tuple[str, str | None], ...] = (
    ("S/16 VINTAGE IVORY CUTLERY", None),
    ("found", "35598C"),
)

# Stock codes whose description is forced after repair, even when null.
LABEL_OVERRIDES: tuple[tuple[str, str], ...] = (("84968B", "SET OF 16 VINTAGE IVORY CUTLERY"),)

# Substring that marks a placeholder description (case-sensitive).
PLACEHOLDER_MARK = "check"

# Issue categories for staff notes, highest priority first; keywords match as
# substrings of the lower-cased note.  A note matching none is Unclassified.
ISSUE_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Mix up", ("wrongly", "mix up")),
    ("Missing from order", ("lost", "missing")),
    ("Wrong Entry", ("entry", "error")),
    ("Online (?)", ("dotcom", "ebay", "amazon")),
    ("Wrong Item", ("credit", "incorrect", "wrong")),
    (
        "Damaged",
        (
            "damage", "dirty", "throw", "wet", "discolour", "faulty", "mouldy",
            "unsale", "crush", "crack", "broke", "damges", "rust",
        ),
    ),
)
UNCLASSIFIED = "Unclassified"


@dataclass(frozen=True)
class ScoreBins:
    """Right-closed bins (edge[i], edge[i+1]] mapped to scores[i]."""

    edges: tuple[float, ...]
    scores: tuple[int, ...]

    @property
    def low(self) -> float:
        return self.edges[0]

    @property
    def high(self) -> float:
        return self.edges[-1]


# Recency in days, distinct purchase dates, and spend.
RECENCY_BINS = ScoreBins((-1, 30, 90, 360, 800), (4, 3, 2, 1))
FREQUENCY_BINS = ScoreBins((-1, 3, 8, 35, 300), (1, 2, 3, 4))
MONETARY_BINS = ScoreBins((-1, 1000, 10000, 100000, 1000000), (1, 2, 3, 4))

# RFM segment rules, highest priority first.  Each rule is (segment, kind, value):
# kind "code" matches the three-digit score, "r"/"f"/"m" one score, and "sum" a
# set of score sums.  The last rule is the fallback.
SEGMENT_RULES: tuple[tuple[str, str, object], ...] = (
    ("Best Customers", "code", "444"),
    ("Big Spenders", "m", 4),
    ("Frequent Shoppers", "f", 4),
    ("Recent Customers", "r", 4),
    ("Worst Customers", "code", "111"),
    ("Small Spenders", "m", 1),
    ("Infrequent Shoppers", "f", 1),
    ("Lost Customers", "r", 1),
    ("Good Customers", "sum", (10, 11, 12, 13)),
    ("Average Customers", "sum", (7, 8, 9)),
    ("Bad Customers", "sum", (4, 5, 6)),
)

SEGMENT_NAMES: tuple[str, ...] = tuple(rule[0] for rule in SEGMENT_RULES)

# Header of the shop's CSV exports and the tokens read as missing values.
CSV_HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
CSV_NULL_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>", "#N/A",
)
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Characters replaced by "_" in output table names.
BAD_NAME_CHARS = '/?<>:*|"'

# Fuzzy label matching: minimum token-sort score and candidates per label.
SIMILARITY_THRESHOLD = 70
SUGGESTION_LIMIT = 5


@dataclass(frozen=True)
class CleaningRules:
    """Everything the description repair needs, bundled for convenience."""

    replacements: tuple[tuple[str, str], ...] = DESCRIPTION_REPLACEMENTS
    exclusions: tuple[tuple[str, str | None], ...] = WINNER_EXCLUSIONS
    overrides: tuple[tuple[str, str], ...] = LABEL_OVERRIDES
    placeholder: str = PLACEHOLDER_MARK
    issue_rules: tuple[tuple[str, tuple[str, ...]], ...] = ISSUE_RULES
    whitespace: str = OUTER_WHITESPACE


@dataclass(frozen=True)
class ScoringRules:
    """RFM bins and segment rules."""

    recency: ScoreBins = RECENCY_BINS
    frequency: ScoreBins = FREQUENCY_BINS
    monetary: ScoreBins = MONETARY_BINS
    segments: tuple[tuple[str, str, object], ...] = field(default=SEGMENT_RULES)


DEFAULT_CLEANING = CleaningRules()
DEFAULT_SCORING = ScoringRules()

#: Words that may follow the noun of a product title: colours, and words for sets and assortments.
TITLE_QUALIFIERS = (
    "black blue bronze brown charcoal copper coral cream gold green grey ivory lavender lilac mint mustard navy ochre "
    "orange peach pink plum purple red rust sage silver slate teal turquoise white yellow assorted set pack"
)
