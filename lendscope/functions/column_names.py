"""Column-name heuristics for detecting sensitive data and last-modified timestamps.

Each rule has a Python version for schema field names and a Column version for names in a catalog.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, when

from lendscope.functions.text import contains_any

# English and Russian column-name substrings that suggest personal or financial data.
COMMON_KEYWORDS = tuple("""
    passport паспорт snils снилс inn инн card карт phone телефон email почта address адрес
    account счет счёт iban fio фио surname фамил name имя birth salary зарплат доход
    balance баланс sum amount
    """.split())
# EXPORT_KEYWORDS applies to CSV exports and table copies; DUMP_KEYWORDS applies to text dumps.
EXPORT_KEYWORDS = COMMON_KEYWORDS + tuple(
    "pasport tel e_mail rs ks отчество patronymic рожден dob income сумма".split()
)
DUMP_KEYWORDS = COMMON_KEYWORDS + ("отчеств", "рожд", "сумм")

# Name substrings that score how well a date column indicates row recency. Other names score 1.
RECENCY_KEYWORDS = {
    3: ("modif", "update", "измен", "обнов"),
    2: ("create", "date", "создан", "дата"),
}


def name_contains_any(name: str, keywords: Iterable[str]) -> bool:
    return any(keyword.lower() in name.lower() for keyword in keywords)


def recency_score_of(name: str) -> int:
    scores = (
        score
        for score, terms in RECENCY_KEYWORDS.items()
        if name_contains_any(name, terms)
    )
    return max(scores, default=1)


def recency_score(name: Column) -> Column:
    scores = (
        when(contains_any(name, terms), score)
        for score, terms in RECENCY_KEYWORDS.items()
    )
    return greatest(*scores, lit(1))
