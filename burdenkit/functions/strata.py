"""Stratification labels: sex, ethnicity and origin, and the compact key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ethnicity words recognised inside a label, in the order they are tested.
ETHNICITY_WORDS: list[str] = ["asian", "black", "white", "other", "multiracial"]


def stratification(label: Column) -> Column:
    """``struct(Sex, Ethnicity, Origin)`` from a free-text stratification label.

    The label is trimmed and lower-cased; its head is the text before the first
    comma and its tail the trimmed rest. The first matching rule wins and no
    match gives three NULLs.
    """
    text = F.lower(F.trim(label))
    head = F.trim(F.substring_index(text, ",", 1))
    has_comma = F.instr(text, ",") > 0
    tail = F.when(has_comma, F.trim(F.substring(text, F.instr(text, ",") + 1, 1 << 30)))
    hispanic_tail = F.coalesce(tail == "hispanic", F.lit(False))

    sex = F.when(head == "overall", "Both").when(head == "hispanic", "Both")
    eth = F.when(head == "overall", "All").when(head == "hispanic", "All")
    org = F.when(head == "overall", "Both").when(head == "hispanic", "Hispanic")
    for exact, ethnicity in (("american indian or alaska native", "AIAN"),
                             ("asian or pacific islander", "NHPI")):
        sex = sex.when(head == exact, "Both")
        eth = eth.when(head == exact, ethnicity)
        org = org.when(head == exact, "Not Hispanic")
    for word in ETHNICITY_WORDS:
        hit = head.contains(word)
        sex = sex.when(hit, "Both")
        eth = eth.when(hit, word.capitalize())
        org = org.when(hit, F.when(hispanic_tail, "Hispanic").otherwise("Not Hispanic"))
    for word, label_ in (("female", "Female"), ("male", "Male")):
        hit = head.contains(word)
        sex = sex.when(hit, label_)
        eth = eth.when(hit, "All")
        org = org.when(hit, "Both")
    return F.struct(sex.alias("Sex"), eth.alias("Ethnicity"), org.alias("Origin"))


def _initials(text: Column) -> Column:
    words = F.split(F.trim(text), r"\s+")
    return F.upper(F.array_join(F.transform(words, lambda w: F.substring(w, 1, 1)), ""))


def stratification_key(sex: Column, ethnicity: Column, origin: Column) -> Column:
    """Origin initials, sex initial and five letters of ethnicity: ``NH_M_WHITE``.

    ``concat`` (not ``concat_ws``) keeps the key NULL when any part is NULL.
    """
    return F.concat(_initials(origin), F.lit("_"), F.upper(F.substring(sex, 1, 1)),
                    F.lit("_"), F.upper(F.substring(ethnicity, 1, 5)))
