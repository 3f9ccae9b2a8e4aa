"""Licence notices in texts, however they are wrapped.

Texts and notices are read as words (letters and digits in lower case) and
compared by hashes of every run of ``SHINGLE`` words; a notice of fewer words is
one run of its whole length. Every run of a text is looked up among those of all
notices, and only the notices are verified, by the exact share of their runs that
the text holds. Long passages may differ a little. Short notices must stand whole,
as one word may tell two licences apart, and are listed in their usual wordings.

Everything happens within a text's row, with built-in functions: no shuffle
and no join, however common a notice is.
"""

from __future__ import annotations

import json
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.common import let

SHINGLE = 5
#: Notices of fewer words must stand whole.
LONG_WORDS = 20

#: Notices and passages of common licences, as they are published.
TEMPLATES = {
    "all-rights-reserved": "All rights reserved.",
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "apache-2.0-header": (
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
        "See the License for the specific language governing permissions and limitations under the License."
    ),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met"
    ),
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "mit": "Released under the MIT License.",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so"
    ),
    "unlicense": "This is free and unencumbered software released into the public domain.",
}

#: What licences are called after "under" or "the terms of". A name that also means something else is no notice.
NAMES = {
    "apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache Software License, Version 2.0"],
    "bsd": ["BSD License"],
    "bsd-2-clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"],
    "bsd-3-clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License"],
    "cc0-1.0": ["CC0 1.0", "Creative Commons CC0", "Creative Commons Zero"],
    "isc": ["ISC License"],
    "epl-1.0": ["Eclipse Public License - v 1.0", "Eclipse Public License, Version 1.0", "Eclipse Public License 1.0", "EPL 1.0"],
    "epl-2.0": ["Eclipse Public License - v 2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License 2.0", "EPL 2.0"],
    "mit": ["MIT License"],
    "mpl-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "mpl-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
}
#: Headings and sentences that are a notice by themselves.
PASSAGES = {
    "apache-2.0": ["Apache License Version 2.0, January 2004"],
    "bsd-3-clause": ["nor the names of its contributors may be used to endorse or promote products derived from this software"],
    "mpl-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0"],
}
GNU = [
    ("gpl", "GNU General Public License", "2", "June 1991"),
    ("gpl", "GNU General Public License", "3", "29 June 2007"),
    ("lgpl", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("lgpl", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("agpl", "GNU Affero General Public License", "3", "19 November 2007"),
]
CREATIVE_COMMONS = {
    "by": ["Attribution"],
    "by-sa": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "by-nc": ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
    "by-nd": ["Attribution-NoDerivatives", "Attribution-NoDerivs"],
    "by-nc-sa": ["Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike"],
    "by-nc-nd": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"],
}


def notices() -> dict[str, list[str]]:
    """Every licence's templates and their usual wordings."""
    names, passages = {k: list(v) for k, v in NAMES.items()}, {k: list(v) for k, v in PASSAGES.items()}
    for short, full, version, day in GNU:
        key = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
        called = [full, f"GNU {short}", short]
        names.setdefault(key, []).extend(f"{name} {v}{version}" for name, v in product(called, ["version ", "v", "v. ", ""]))
        names[key] += [f"{short}v{version}", f"GNU {short}v{version}"]
        passages.setdefault(key, []).extend([f"{full} Version {version}, {day}", f"version {version} of the {full}"])
        passages[key] += [f"{full} as published by the Free Software Foundation, {either}version {version} of the License" for either in ("", "either ")]
    for (code, called), version in product(CREATIVE_COMMONS.items(), ["2.0", "2.5", "3.0", "4.0"]):
        names[f"cc-{code}-{version}"] = [f"CC {code} {version}", f"Creative Commons {code} {version}", *(f"Creative Commons {name} {version}" for name in called)]
    out = {name: [text] for name, text in TEMPLATES.items()}
    for key, called in names.items():
        out.setdefault(key, []).extend(f"{lead} {name}" for lead, name in product(["under", "under the", "under a", "terms of the"], called))
    for key, texts in passages.items():
        out.setdefault(key, []).extend(texts)
    for key in {*names, "unlicense"} - {"bsd"}:
        out[key].append(f"SPDX-License-Identifier: {key}")
    return {key: sorted({spelt for t in texts for spelt in (t, t.replace("License", "Licence"))}) for key, texts in out.items()}


def _words(text: Column) -> Column:
    """Hashes of a text's words."""
    return F.transform(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""), lambda w: F.xxhash64(w))


def _run(words: Column, start: Column, size: int) -> Column:
    return F.xxhash64(*(F.get(words, start + k) for k in range(size)))


def _shingles(words: Column) -> Column:
    """Hashes of every run of SHINGLE words, in order; empty for shorter texts."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE), lambda i: _run(words, i, SHINGLE))
    return F.when(F.size(words) >= SHINGLE, runs).otherwise(F.array().cast("array<bigint>"))


def template_table(spark: SparkSession, templates: dict[str, str | list[str]]) -> list[dict]:
    """Each wording's licence, number of words, first word and distinct runs; wordings without words are an error."""
    texts = [(name, text) for name, found in templates.items() for text in ([found] if isinstance(found, str) else found)]
    words = spark.createDataFrame(texts, "license string, text string").select("license", "text", _words(F.col("text")).alias("words"))
    whole = F.coalesce(*(F.when(F.size("words") == n, _run(F.col("words"), F.lit(0), n)) for n in range(1, SHINGLE)))
    runs = F.when(F.size("words") < SHINGLE, F.array(whole)).otherwise(F.array_distinct(_shingles(F.col("words"))))
    rows = words.select("license", "text", F.size("words").alias("n"), F.get("words", F.lit(0)).alias("start"), runs.alias("shingles")).collect()
    if empty := [r.license for r in rows if not r.n]:
        raise ValueError(f"templates without words: {empty}")
    return list({(r.license, *r.shingles): r.asDict() for r in rows}.values())


def find_licenses(docs: DataFrame, templates: dict[str, str | list[str]] | None = None, id_col: str = "doc_id", text_col: str = "text", containment: float = 0.8) -> DataFrame:
    """One row per text and licence found in it.

    ``templates`` has one or more wordings by licence, by default ``notices()``.
    Returns the id column, ``license``, ``containment`` (largest share of a
    wording's runs of words in the text: at least the limit, and all of a notice
    under LONG_WORDS words) and ``word`` (place of the first of them, from 1).
    Case, punctuation and line breaks, such as those of comment blocks, do not
    matter. Null and empty texts match nothing. Repeated rows are reported each.
    Templates are few and go into the plan.
    """
    table = template_table(docs.sparkSession, notices() if templates is None else templates)
    long = sorted({s for t in table if t["n"] >= SHINGLE for s in t["shingles"]})
    short = [t for t in table if t["n"] < SHINGLE]
    starts, sizes = sorted({t["start"] for t in short}), sorted({t["n"] for t in short})
    entries = [{"license": t["license"], "least": containment if t["n"] >= LONG_WORDS else 1.0, "shingles": t["shingles"]} for t in table]
    known = F.from_json(F.lit(json.dumps(entries)), "array<struct<license string, least double, shingles array<bigint>>>")

    present = lambda values: F.filter(values, lambda x: x.isNotNull())
    at = lambda run, place: F.struct(run.alias("run"), (place + 1).alias("word"))

    def hits(words: Column) -> Column:
        found = [present(F.transform(_shingles(words), lambda s, i: F.when(s.isin(long), at(s, i))))]
        if short:
            begun = present(F.transform(words, lambda w, i: F.when(w.isin(starts), i)))
            found.append(F.flatten(F.transform(begun, lambda i: F.array(*(at(_run(words, i, n), i) for n in sizes)))))
        return F.concat(*found)

    def matches(hits: Column) -> Column:
        runs = F.transform(hits, lambda h: h.run)
        word = lambda s: F.get(hits, F.array_position(runs, s).cast("int") - 1).word
        held = lambda distinct: F.transform(known, lambda t: F.struct(t.license.alias("license"), t.least.alias("least"), F.size(t.shingles).alias("n"), F.array_intersect(t.shingles, distinct).alias("shared")))
        enough = F.filter(let(F.array_distinct(runs), held), lambda t: (F.size(t.shared) > 0) & (F.size(t.shared) / t.n >= t.least))
        return F.when(F.size(hits) > 0, F.transform(enough, lambda t: F.struct(t.license.alias("license"), (F.size(t.shared) / t.n).alias("share"), F.array_min(F.transform(t.shared, word)).alias("word"))))

    def by_license(found: Column) -> Column:
        own = lambda name: F.filter(found, lambda m: m.license == name)
        best = lambda name: F.struct(name.alias("license"), F.array_max(F.transform(own(name), lambda m: m.share)).alias("containment"), F.array_min(F.transform(own(name), lambda m: m.word)).alias("word"))
        return F.transform(F.array_distinct(F.transform(found, lambda m: m.license)), best)

    found = let(let(let(_words(F.coalesce(F.col(text_col), F.lit(""))), hits), matches), by_license)
    rows = docs.select(F.col(id_col), F.explode_outer(found).alias("found"))  # an inner explode would compute the array twice, to filter by its size
    return rows.select(id_col, "found.license", "found.containment", "found.word").where("license is not null")
