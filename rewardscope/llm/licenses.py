"""Licences named in texts: mentions, notices and licence expressions.

One Aho-Corasick automaton looks for all phrases at once in the words of a
text.  Identifier tags (``SPDX-License-Identifier: MIT OR Apache-2.0``) are
followed by an expression, which a shunting-yard parser turns into the
licences it names and whether permissive ones are enough to satisfy it.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardscope.llm.spdx import IDENTIFIERS
from rewardscope.sources.tables import table_path

#: Phrases that mention a licence, and their labels.
MENTIONS = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Phrases of licence notices, as words, and the identifiers they stand for.
NOTICES = {
    "released under the mit license": "MIT",
    "permission is hereby granted free of charge to any person obtaining a copy": "MIT",
    "licensed under the apache license version 2 0": "Apache-2.0",
    "mozilla public license version 2 0": "MPL-2.0",
    "redistribution and use in source and binary forms": "BSD-2-Clause",
    "licensed under cc by 4 0": "CC-BY-4.0",
    "licensed under cc by sa 4 0": "CC-BY-SA-4.0",
    "licensed under cc by nc 4 0": "CC-BY-NC-4.0",
    "this is free and unencumbered software released into the public domain": "Unlicense",
}
#: Names of the GNU licences, the identifiers they begin, and their versions.
GNU = {
    "gnu general public license": ("GPL", ("1", "2", "3")),
    "gnu library general public license": ("LGPL", ("2",)),
    "gnu lesser general public license": ("LGPL", ("2 1", "3")),
    "gnu affero general public license": ("AGPL", ("3",)),
}
for _name, (_begins, _versions) in GNU.items():
    for _version in _versions:
        _identifier = f"{_begins}-{_version.replace(' ', '.') if ' ' in _version else _version + '.0'}"
        NOTICES[f"{_name} version {_version}"] = f"{_identifier}-only"
        NOTICES[f"{_name} version {_version} or later"] = f"{_identifier}-or-later"
        NOTICES[f"{_name} as published by the free software foundation either version {_version} of the license or at your option any later version"] = f"{_identifier}-or-later"
#: Phrases of further clauses, which turn one identifier into another.
CLAUSES = {
    "neither the name of": ("BSD-2-Clause", "BSD-3-Clause"),
    "all advertising materials mentioning features": ("BSD-3-Clause", "BSD-4-Clause"),
}

#: Identifiers whose terms ask for little more than credit.
PERMISSIVE = frozenset(
    ["0BSD", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC0-1.0", "ISC", "MIT", "Unlicense", "Zlib"]
)
_KNOWN = {name.lower(): name for name in IDENTIFIERS}
#: Names of the GNU licences before they said whether later versions count.
_OLDER = re.compile(r"((?:A|L)?GPL-\d\.\d|GFDL-\d\.\d)(\+?)", re.IGNORECASE)

#: Lower-cases A-Z and turns every ASCII character that no word holds into a space.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_TAG = "spdx license identifier"
_EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TERM = re.compile(r"[()]|[A-Za-z0-9.+:\-]+")
_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}

FOUND = (
    T.StructType()
    .add("n_words", T.LongType())
    .add("n_base", T.LongType())
    .add("first_word", T.LongType())
    .add("last_word", T.LongType())
    .add("base_labels", T.StringType())
    .add("labels", T.StringType())
    .add("score", T.DoubleType())
    .add("permissive", T.BooleanType())
)


def current_name(identifier: str) -> str:
    """An identifier as the licence list spells it today; others stay as they are."""
    if older := _OLDER.fullmatch(identifier):
        identifier = older[1] + ("-or-later" if older[2] else "-only")
    elif identifier.lower() not in _KNOWN:
        plain = identifier.removesuffix("+")
        return _KNOWN.get(plain.lower(), identifier)
    return _KNOWN.get(identifier.lower(), identifier)


def parse_expression(text: str) -> tuple[frozenset[str], bool] | None:
    """Identifiers in a licence expression, and whether permissive licences
    satisfy it: ``OR`` needs one side, ``AND`` both, ``WITH`` adds an exception
    and changes nothing.  Reads as far as the text is an expression; None if
    that is no complete one.  Unlisted licences count as not permissive; where
    an expression names nothing else, it is None unless they are marked as
    ``LicenseRef``, because prose looks the same."""
    values: list[tuple[frozenset[str], bool]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        if operator == "WITH":
            values.append(left)
        else:
            values.append((left[0] | right[0], (left[1] or right[1]) if operator == "OR" else (left[1] and right[1])))

    after_value = False
    for term in _TERM.findall(text):
        operator = term.upper()
        if after_value and operator in _PRECEDENCE:
            while waiting and _PRECEDENCE.get(waiting[-1], 0) >= _PRECEDENCE[operator]:
                apply()
            waiting.append(operator)
            after_value = False
        elif after_value and term == ")":
            while waiting and waiting[-1] != "(":
                apply()
            if not waiting:
                break
            waiting.pop()
        elif after_value:
            break  # prose goes on after the expression
        elif term == "(":
            waiting.append(term)
        elif waiting and waiting[-1] == "WITH":
            values.append((frozenset(), True))
            after_value = True
        elif term == ")" or operator in _PRECEDENCE:
            return None
        elif (name := current_name(term)) not in IDENTIFIERS and name.isalpha() and name.islower():
            if not waiting or waiting.pop() == "(":
                return None
            after_value = True
            break  # prose goes on with "and" or "or"
        else:
            values.append((frozenset([name]), name in PERMISSIVE))
            after_value = True
    while after_value and waiting and waiting[-1] != "(":
        apply()
    if not after_value or waiting:
        return None
    return values[0] if any(name in IDENTIFIERS or "LicenseRef-" in name for name in values[0][0]) else None


@cache
def _automaton() -> ahocorasick.Automaton:
    phrases: dict[str, list[tuple[str, str]]] = {f" {_TAG} ": [("tag", "")]}
    for kind, table in (("mention", MENTIONS), ("notice", NOTICES), ("clause", dict.fromkeys(CLAUSES, ""))):
        for phrase, label in table.items():
            phrases.setdefault(f" {phrase} ", []).append((kind, label or phrase))
    found = ahocorasick.Automaton()
    for phrase, meanings in phrases.items():
        found.add_word(phrase, (len(phrase), meanings))
    found.make_automaton()
    return found


def scan_text(text: str | None) -> dict:
    """What :func:`licenses` returns for one text."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split(b" ")
    words = [w for w in words if w]
    joined = f" {b' '.join(words).decode('utf-8', 'surrogatepass')} "
    starts, mentioned, noticed, clauses, tagged = [], set(), set(), set(), False
    at = word = 0
    for end, (length, meanings) in _automaton().iter(joined):
        start = end - length + 1
        # Spaces before the phrase count the words before it; phrases come by their ends, so it may start earlier.
        word += joined.count(" ", at, start) if start >= at else -joined.count(" ", start, at)
        at = start
        for kind, label in meanings:
            if kind == "mention":
                starts.append(word)
                mentioned.add(label)
            elif kind == "notice":
                noticed.add(label)
            elif kind == "clause":
                clauses.add(label)
            else:
                tagged = True
    for phrase, (short, long) in CLAUSES.items():
        if phrase in clauses and short in noticed:
            noticed = noticed - {short} | {long}
    # "Version 2 or later" holds the words of "version 2".
    licences = noticed - {name.replace("-or-later", "-only") for name in noticed if name.endswith("-or-later")}
    permissive, declared = [name in PERMISSIVE for name in licences], False
    for match in _EXPRESSION.finditer(text) if tagged else ():
        if parsed := parse_expression(match[1]):
            declared = True
            licences |= parsed[0]
            permissive.append(parsed[1])
    return {
        "n_words": len(words),
        "n_base": len(starts),
        "first_word": min(starts, default=None),
        "last_word": max(starts, default=None),
        "base_labels": ",".join(sorted(mentioned)),
        "labels": ",".join(sorted(mentioned | licences)),
        "score": 1.0 if declared else 0.9 if licences else 0.5 if mentioned else 0.0,
        "permissive": all(permissive) if permissive else None,
    }


def licenses(text: Column) -> Column:
    """Licences of each text, as a struct.

    ``n_words``; ``n_base`` places where a phrase of ``MENTIONS`` stands, with
    the ``first_word`` and ``last_word`` where one starts; ``base_labels`` of
    these and ``labels`` with the licences of notices and expressions too;
    ``score``, 1 for a declared expression, 0.9 for a notice, 0.5 for a mere
    mention, else 0; and whether all licences found are ``permissive`` (null if
    none was identified).  Null and empty texts have no words and no labels.
    """

    @F.arrow_udf(FOUND)
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([scan_text(t.as_py()) for t in texts], _ARROW)

    return of(text)


_ARROW = pa.struct(
    {
        "n_words": pa.int64(),
        "n_base": pa.int64(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "base_labels": pa.string(),
        "labels": pa.string(),
        "score": pa.float64(),
        "permissive": pa.bool_(),
    }
)


def licenses_job(spark, data_dir: str) -> DataFrame:
    """Licences named in every document of the corpus."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return docs.select("doc_id", licenses(F.col("text")).alias("found")).select("doc_id", "found.*")
