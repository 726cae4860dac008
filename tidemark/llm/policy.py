"""Which licenses the texts of a corpus state, and how much text each covers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = r"[ \t\n\r]+"
GRANTED = "licensed under", "released under"
# License names as statements spell them, by the identifier reported.
LICENSES = {"MIT": "MIT License", "Apache-2.0": "Apache License, Version 2.0",
            "GPL-3.0": "GNU General Public License, version 3", "CC-BY-NC-4.0": "CC BY-NC 4.0"}
# Statements that stand alone.
NOTICES = {"all-rights-reserved": "all rights reserved"}


def _pattern(phrase: str) -> str:
    """The words of a phrase, taken literally, with any white space between them."""
    return SPACE.join(rf"\Q{word}\E" for word in phrase.split())


def _whole(pattern: str) -> str:
    return rf"(?i)(?<![\p{{L}}\p{{N}}]){pattern}(?![\p{{L}}\p{{N}}])"


def license_coverage(docs: DataFrame, licenses: Mapping[str, str] = LICENSES, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Per license that some ``text`` states: ``license``, ``documents`` and their ``words``.

    A text states a license by 'licensed under' or 'released under', perhaps
    'the', and its name, or by a notice. Naming a license is not enough. Equal
    texts count each, and a text with several licenses counts fully for each.
    NULL and empty texts state none, and an empty table gives no rows.
    """
    granted = rf"(?:{'|'.join(map(_pattern, GRANTED))}){SPACE}(?:the{SPACE})?"
    patterns = {name: _whole(granted + _pattern(phrase)) for name, phrase in licenses.items()}
    patterns |= {name: _whole(_pattern(phrase)) for name, phrase in notices.items()}
    stated = F.filter(F.array(*[F.when(F.col("text").rlike(pattern), F.lit(name)) for name, pattern in patterns.items()]), F.isnotnull)
    words = F.regexp_count("text", F.lit(r"[^ \t\n\r]+")).cast("long")
    return (docs.select(F.explode(stated).alias("license"), words.alias("words"))
            .groupBy("license").agg(F.count(F.lit(1)).alias("documents"), F.sum("words").alias("words")))
