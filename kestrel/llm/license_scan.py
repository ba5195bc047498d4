"""Licences of files: notices matched to templates, and inheritance from the nearest directory above."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from importlib.resources import files as package_files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import small_side, stored, text_udf

# Short notices by which files state their licence. The names are SPDX identifiers.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License, CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related rights to this work, CC0 1.0",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0",
}
_GNU = ("{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General Public License as published by "
        "the Free Software Foundation, either version {2} of the License, or (at your option) any later version. {0} is distributed in the hope "
        "that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR "
        "PURPOSE. See the GNU {1}General Public License for more details. You should have received a copy of the GNU {1}General Public License "
        "along with this program. If not, see https://www.gnu.org/licenses/")
# Headers, titles and openings as the licences themselves word them.
HEADERS = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
                   "in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY "
                   "KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."],
    "CC-BY-4.0": ["Attribution 4.0 International"],
    "CC-BY-NC-4.0": ["Attribution-NonCommercial 4.0 International"],
    "CC-BY-SA-4.0": ["Attribution-ShareAlike 4.0 International"],
    "GPL-2.0": [_GNU.format("This program", "", "2")],
    "GPL-3.0": [_GNU.format("This program", "", "3")],
    "LGPL-2.1": [_GNU.format("This library", "Lesser ", "2.1")],
    "LGPL-3.0": [_GNU.format("This library", "Lesser ", "3")],
    "MIT": ["MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files (the \"Software\"), to deal in the Software without restriction"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
                "this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
}
MIN_COSINE = 0.7
# File names whose licence holds for the whole directory.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([-._].*)?$"

# So many of the most frequent words are held with their counts; rarer ones weigh like a word of one file.
COUNTED_WORDS = 200_000
# The comment a file starts with, behind an interpreter line.
_LEADING_COMMENT = re.compile(
    rb"\A(?:#![^\n]*\n)?\s*(/\*.*?\*/|<!--.*?-->|\"\"\".*?\"\"\"|(?:[ \t]*(?:#|//|--|;|%)[^\n]*(?:\n|\Z))+)", re.DOTALL)

_PLAIN = bytes(c + 32 if 65 <= c <= 90 else 32 if c < 128 and not chr(c).isalnum() and c != 46 else c for c in range(256))


def _terms(text: bytes) -> list[bytes]:
    """Lower-case words; a dot counts only within a word, as in version numbers."""
    return [w for x in text.translate(_PLAIN).split() if (w := x.strip(b"."))]


def full_texts() -> dict[str, list[str]]:
    """The licences' own texts, by SPDX identifier."""
    folder = package_files("kestrel.llm") / "licences"
    return {x.name.removesuffix(".txt"): [x.read_text("utf-8")] for x in folder.iterdir() if x.name.endswith(".txt")}


class TemplateMatcher:
    """Cosine of notices and templates in the space of words weighted by rarity."""

    def __init__(self, templates: dict[str, list[str]], weight: dict[bytes, float], rare: float):
        self.weight, self.rare = weight, rare
        self.names, self.having = [], defaultdict(list)
        for name, text in sorted((name, text) for name, texts in templates.items() for text in texts):
            weights = self.weights(text.encode())
            length = math.sqrt(sum(w * w for w in weights.values()))
            for term, w in weights.items():
                self.having[term].append((len(self.names), w / length))
            self.names.append(name)
        self.having = dict(self.having)

    def weights(self, text: bytes) -> dict[bytes, float]:
        return {t: n * self.weight.get(t, self.rare) for t, n in Counter(_terms(text)).items()}

    def best(self, notice: bytes) -> tuple[float, str]:
        weights = self.weights(notice)
        dots = defaultdict(float)
        for term in weights.keys() & self.having.keys():
            for template, w in self.having[term]:
                dots[template] += weights[term] * w
        if not dots:
            return 0.0, ""
        dot, name = max((dot, self.names[template]) for template, dot in dots.items())
        return dot / math.sqrt(sum(w * w for w in weights.values())), name


def scan_licences(files: DataFrame, templates: dict[str, str] = TEMPLATES, min_cosine: float = MIN_COSINE) -> DataFrame:
    """The licence of each file of ``files(path, text)``: ``(path, licence, cosine, basis, licence_path)``.

    A file as a whole and the comment it starts with are compared with full licence
    texts, notices and standard headers; if none fits, every line is compared with the notices
    and headers. Own ``templates`` replace all of these. The most similar counts if its cosine is at least ``min_cosine``
    (``basis`` is ``notice``). A file without a notice takes the licence of the nearest
    directory at or above its own that has a licence file with one (``inherited``, with that
    file's path); otherwise its licence is null and the basis ``none``. Of several licence files
    in a directory the most similar counts, then the first by path.

    How rare a word is gets counted over all files. Null and empty texts have no notice. A
    null path is a file outside all directories. Repeated rows give repeated results.
    """
    n_files = files.count()
    present = text_udf(lambda text: [t.decode("utf-8", "replace") for t in set(_terms(text))], pa.list_(pa.string()), "array<string>")
    having = files.select(F.explode(present("text")).alias("term")).groupBy("term").agg(F.count("*").alias("n")).where("n > 1")
    weight = {r.term.encode(): 1 + math.log((1 + n_files) / (1 + r.n)) for r in having.orderBy(F.desc("n"), "term").limit(COUNTED_WORDS).collect()}
    rare = 1 + math.log((1 + n_files) / 2)
    notices = defaultdict(list, {name: [text] for name, text in templates.items()})
    for name, texts in HEADERS.items() if templates is TEMPLATES else ():
        notices[name] += texts
    short = TemplateMatcher(notices, weight, rare)
    full = TemplateMatcher(full_texts() if templates is TEMPLATES else {}, weight, rare)

    def match(text: bytes) -> dict:
        comment = _LEADING_COMMENT.match(text)
        blocks = [text, comment[1]] if comment else [text]
        cosine, name = max(m.best(block) for m in (full, short) for block in blocks)
        # A licence's text names other licences, so single lines count only if no whole block fits.
        if cosine < min_cosine:
            cosine, name = max((cosine, name), *map(short.best, set(text.split(b"\n"))))
        return {"licence": name if cosine >= min_cosine else None, "cosine": cosine}

    notice = text_udf(match, pa.struct([("licence", pa.string()), ("cosine", pa.float64())]), "struct<licence:string,cosine:double>")
    own = stored(
        files.select("path", F.when(F.col("path").contains("/"), F.regexp_extract("path", r"(?s)^(.*)/", 1))
                     .when(F.col("path").isNotNull(), "").alias("folder"),
                     notice("text").alias("n")).select("path", "folder", "n.*"), "licence-notices")

    named = own.where(F.col("licence").isNotNull() & F.substring_index("path", "/", -1).rlike(LICENCE_FILE))
    best = F.struct((-F.col("cosine")).alias("order"), "path", "licence")
    by_folder = named.groupBy(F.col("folder").alias("above")).agg(F.min(best).alias("best"))
    steps = F.split("folder", "/", -1)
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda i: F.struct(
        i.alias("depth"), F.array_join(F.slice(steps, F.lit(1), i), "/").alias("above")))
    inherited = stored(
        own.where("licence is null").select("folder").distinct().select("folder", F.inline(above)).join(by_folder, "above")
        .groupBy("folder").agg(F.max_by("best", "depth").alias("best")), "inherited-licences")
    return own.join(small_side(inherited, 512), "folder", "left").select(
        "path", F.coalesce("licence", "best.licence").alias("licence"), "cosine",
        F.when(F.col("licence").isNotNull(), "notice").when(F.col("best").isNotNull(), "inherited").otherwise("none").alias("basis"),
        F.when(F.col("licence").isNull(), F.col("best.path")).alias("licence_path"))
