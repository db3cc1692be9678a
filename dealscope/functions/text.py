"""Flags and parts derived from the free-text and coded text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealscope.functions.labels import col, rtrim_whitespace

# Keyword flags over the lower-cased client objectives: (flag column, substring).
OBJECTIVE_KEYWORDS = [
    ("obj_produt", "produt"),
    ("obj_renov", "renov"),
    ("obj_licen", "licen"),
    ("obj_reduz", "reduz"),
    ("obj_windows", "windows"),
    ("obj_office", "office"),
    ("obj_servidores", "servidores"),
    ("obj_suporte", "suporte"),
    ("obj_nuvem", "nuvem"),
    ("obj_seguranca", "segurança"),
]

# Legal-form and public-body flags over the lower-cased client name:
# (flag column, substring).  cli_sa is built separately, see client_flag_columns.
CLIENT_KEYWORDS = [
    ("cli_ltda", "ltda"),
    ("cli_estadual", "estado"),
    ("cli_comercio", "comercio"),
    ("cli_secretaria", "secretaria"),
    ("cli_tribunal", "tribunal"),
    ("cli_federal", "federal"),
]
# The two client flags that stay null for a null name (the others become 1).
NULLABLE_CLIENT_FLAGS = ("cli_ltda", "cli_estadual")
CLIENT_FLAG_ORDER = ["cli_ltda", "cli_estadual", "cli_comercio", "cli_sa",
                     "cli_secretaria", "cli_tribunal", "cli_federal"]


def contains_flag(text: Column, needle: str, null_value: int | None = 1) -> Column:
    """1 when ``text`` contains ``needle``; a null text gives ``null_value``."""
    flag = text.contains(F.lit(needle)).cast("int")
    return flag if null_value is None else F.coalesce(flag, F.lit(null_value))


def objective_flag_columns(objectives: str | Column = "objectives", null_text: bool = False) -> dict[str, Column]:
    """Ten keyword flags; accents matter, case does not; a null text sets all ten.

    With ``null_text`` it sets none, as a text without keywords does.
    """
    lowered = F.lower(col(objectives))
    return {name: contains_flag(lowered, word, 0 if null_text else 1) for name, word in OBJECTIVE_KEYWORDS}


def client_flag_columns(client_name: str | Column = "client_name", null_text: bool = False,
                        literal_sa: bool = False) -> dict[str, Column]:
    """Seven flags from the client's legal name.

    ``cli_sa`` is set by the literal ``s/a`` or by the pattern ``s.a.`` in which
    each dot is any character, so ``estado`` also sets it.  A null name leaves
    ``cli_ltda`` and ``cli_estadual`` null, gives ``cli_sa`` 0 and the rest 1.  With
    ``literal_sa`` the dots of ``s.a.`` are dots, and with ``null_text`` all flags of a null name are 0.
    """
    lowered = F.lower(col(client_name))
    flags = {}
    for name, word in CLIENT_KEYWORDS:
        null_value = 0 if null_text else None if name in NULLABLE_CLIENT_FLAGS else 1
        flags[name] = contains_flag(lowered, word, null_value)
    dotted = lowered.contains(F.lit("s.a.")) if literal_sa else lowered.rlike(r"(?s)s.a.")
    flags["cli_sa"] = F.coalesce((lowered.contains(F.lit("s/a")) | dotted).cast("int"), F.lit(0))
    return {name: flags[name] for name in CLIENT_FLAG_ORDER}


def business_unit_parts(business_unit: str | Column = "business_unit") -> tuple[Column, Column]:
    """(unit, sub_unit): spaces removed, split on '-', first and second piece."""
    pieces = F.split(F.replace(col(business_unit), F.lit(" "), F.lit("")), "-", -1)
    return F.get(pieces, 0), F.get(pieces, 1)


def sales_unit_parts(sales_unit: str | Column = "sales_unit", null_text: bool = False) -> tuple[Column, Column]:
    """(is_private, city) from 'City' or 'City (Sector)'.

    ``is_private`` is 1 when the text contains 'Privado' (case-sensitive) and 1
    for a null text (0 with ``null_text``); the city is the text before the first '(' without trailing
    whitespace.
    """
    text = col(sales_unit)
    is_private = contains_flag(text, "Privado", 0 if null_text else 1)
    city = rtrim_whitespace(F.substring_index(text, "(", 1))
    return is_private, city
