"""Business rules that classify transactions from their free-text description.

The rules are data: a caller may pass its own list. Each rule is a set of SQL LIKE
patterns tried on the lower-cased description ('%' any run of characters, line
breaks included; '_' any one character); the first rule that matches wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwise.functions.text import trim_unicode

# Transaction type rules, in priority order: (type, LIKE patterns on the lowered description).
TRANSACTION_TYPE_RULES: list[tuple[str, tuple[str, ...]]] = [
    ("POS Purchase", ("pokupka:%",)),
    ("Bill Payment", ("oplata:%",)),
    ("Online Subscription", ("%apple.com/bill%", "%spotify ab%")),
    ("ATM Withdrawal", ("znyattya gotivky:%",)),
    ("P2P Transfer", ("perekaz vid%", "perekaz na kartu%", "p2p popovnennya%")),
    ("Business Account Funding", ("popovnennya rahunku fop%",)),
    ("Refund", ("povernennya:%",)),
    ("System Charge", ("interest_charge%",)),
]
DEFAULT_TRANSACTION_TYPE = "Other"

# Words in the lowered description that mark money coming in; the amount's sign is not used.
CREDIT_WORDS: tuple[str, ...] = ("perekaz", "popovnennya", "povernennya")

# Merchant codes that are not merchants: unknown code and money transfers.
NON_MERCHANT_MCCS: tuple[str, ...] = ("UNKNOWN", "4829")

# Prefixes of card purchases and bill payments, ahead of the merchant's name.
MERCHANT_PREFIXES: tuple[str, ...] = ("pokupka: ", "oplata: ")
MERCHANT_PREFIXES_EXACT: tuple[str, ...] = ("Pokupka: ", "Oplata: ")

# The merchant name is the shortest leading text followed by a comma, ' #' or the end,
# never crossing a line break.
_NAME_HEAD = r"^([^\n]*?)(?:,| #|\z)"


def _any_like(text: Column, patterns: Sequence[str]) -> Column:
    cond = text.like(patterns[0])
    for p in patterns[1:]:
        cond = cond | text.like(p)
    return cond


def transaction_type(
    description: Column,
    rules: Sequence[tuple[str, Sequence[str]]] = TRANSACTION_TYPE_RULES,
    default: str = DEFAULT_TRANSACTION_TYPE,
) -> Column:
    """Type label of the first matching rule; the default for no match or NULL text."""
    lowered = F.lower(description)
    expr = None
    for label, patterns in rules:
        cond = F.coalesce(_any_like(lowered, patterns), F.lit(False))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def transaction_category(description: Column, credit_words: Sequence[str] = CREDIT_WORDS) -> Column:
    """'Credit' when the lowered description contains a credit word, else 'Debit'."""
    lowered = F.lower(description)
    cond = _any_like(lowered, [f"%{w}%" for w in credit_words])
    return F.when(F.coalesce(cond, F.lit(False)), "Credit").otherwise("Debit")


def _name_head(text: Column) -> Column:
    return F.when(text.rlike(_NAME_HEAD), F.regexp_extract(text, _NAME_HEAD, 1))


def _strip_prefix(description: Column, test: Column, prefixes: Sequence[str]) -> Column:
    """The description without the first listed prefix that ``test`` finds at its start."""
    out = None
    for p in prefixes:
        cond = test.startswith(p)
        cut = F.substring(description, len(p) + 1, 1 << 30)
        out = F.when(cond, cut) if out is None else out.when(cond, cut)
    return out


def merchant_name(description: Column) -> Column:
    """Merchant name in a description; prefixes are recognised in any letter case.

    Drops a leading 'pokupka: ' / 'oplata: ' (any case), takes the head up to a comma,
    ' #' or the end, trims it, and returns NULL when nothing is left.
    """
    lowered = F.lower(description)
    rest = _strip_prefix(description, lowered, MERCHANT_PREFIXES).otherwise(description)
    name = trim_unicode(_name_head(rest))
    return F.when(name != "", name)


def merchant_name_exact_prefix(description: Column) -> Column:
    """Merchant name with case-sensitive prefix removal: a prefix recognised only when
    lower-cased yields NULL, and an empty name stays ''."""
    lowered = F.lower(description)
    has_prefix = F.coalesce(_any_like(lowered, [f"{p}%" for p in MERCHANT_PREFIXES]), F.lit(False))
    exact = _strip_prefix(description, description, MERCHANT_PREFIXES_EXACT)
    name = (
        F.when(has_prefix & exact.isNotNull(), _name_head(exact))
        .when(has_prefix, F.lit(None).cast("string"))
        .otherwise(_name_head(description))
    )
    return trim_unicode(name)


def is_merchant_mcc(mcc: Column) -> Column:
    """True for codes that identify a merchant (a NULL code is not one)."""
    return ~mcc.isin(*NON_MERCHANT_MCCS) & mcc.isNotNull()
