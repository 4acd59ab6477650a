"""License notices in texts, recognised by conditional compression.

A sentence that speaks of a license is compressed on its own and once more with each license
template as a raw dictionary. The better a template saves bytes, the more of the sentence it
explains. The best template is confirmed by comparing the words: the names and numbers that tell
licenses apart must all be there.

License texts and file headers are compared in the same way with the full standard texts, wherever
their lines break. Runs of words that any of those texts holds mark where such a passage begins and
ends; compression and then the wording decide which license it is. Titles and SPDX lines name their
license themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame

from tallyloom.llm.licenses import license_texts
from tallyloom.llm.words import limit_batches

# Usual notices of each license, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without "
                    "modification, are permitted under the BSD 3-Clause License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0. This work is licensed under a Creative Commons "
                 "Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0. This work is licensed under a Creative Commons "
                    "Attribution-NonCommercial 4.0 International License.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0. This work is licensed under a Creative Commons "
                    "Attribution-ShareAlike 4.0 International License.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License. Licensed under the MIT License.",
    "MPL-2.0": "This work is subject to the terms of the Mozilla Public License, version 2.0.",
}
# The words that must appear, in any order, for a license to be confirmed.
MARKS = {
    "Apache-2.0": ["apache", "2.0"],
    "BSD-3-Clause": ["bsd", "3-clause"],
    "CC-BY-4.0": ["4.0"],
    "CC-BY-NC-4.0": ["4.0"],
    "CC-BY-SA-4.0": ["4.0"],
    "GPL-2.0": ["general", "public", "2"],
    "GPL-3.0": ["general", "public", "3"],
    "LGPL-3.0": ["lesser", "general", "public", "3"],
    "MIT": ["mit"],
    "MPL-2.0": ["mozilla", "2.0"],
}
MENTION = re.compile(r"licen[sc]e|redistribution and use", re.IGNORECASE)
# Any part of a license text that stands alone holds one of these; line breaks may split the words.
LEGAL = re.compile(r"licen[sc]e|redistribut|hereby|warrant(?:y|ies)", re.IGNORECASE)
WORD = re.compile(r"[^\W_]+")
# Words of a run that is looked up in the license texts, most other words between two runs of one
# passage, and the fewest words that make a passage.
RUN, MOST_BETWEEN, LEAST_WORDS = 5, 12, 20
SPDX = re.compile(r"SPDX-License-Identifier:[^\S\n]*([\w.+() -]*[\w.+)])")
TITLE = re.compile(r"^\W*(?:the[^\S\n]+)?(?:(MIT)[^\S\n]+license(?:[^\S\n]+\(MIT\))?"
                   r"|(?:BSD[^\S\n]+([23])-clause)[^\S\n]+license)\W*$",
                   re.IGNORECASE | re.MULTILINE)
SENTENCE_END = re.compile(r"[.!?](?=\s)|\n")
# Share of a notice's words that the template must hold.
LEAST_SHARED = 0.7
# License texts that save at least this share of the most bytes saved are compared word by word.
CLOSE = 0.9


def _words(text: str) -> list[str]:
    return [w.strip(".,;:()\"'") for w in text.lower().split()]


def _size(text: str, template: str | None = None) -> int:
    """Compressed bytes of ``text``, given a template or not."""
    given = zstandard.ZstdCompressionDict(
        template.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT) if template else None
    compressor = zstandard.ZstdCompressor(level=19, dict_data=given, write_content_size=False)
    return len(compressor.compress(text.encode("utf-8", "replace")))


@lru_cache(maxsize=4096)
def recognise(notice: str) -> tuple[str, int, str] | None:
    """License, bytes saved and changed words of a notice; None if no template is confirmed.

    Changed words are listed as ``-missing +added`` against the closest wording in the template.
    """
    alone, words = _size(notice), _words(notice)
    ranked = sorted(((alone - _size(notice, text), name) for name, text in TEMPLATES.items()),
                    key=lambda pair: (-pair[0], pair[1]))
    for saved, name in ranked:
        if saved <= 0:
            return None
        wordings = [_words(part) for part in re.split(r"(?<=\.)\s", TEMPLATES[name])]
        best = max(wordings, key=lambda own: SequenceMatcher(None, own, words, False).ratio())
        steps = SequenceMatcher(None, best, words, False).get_opcodes()
        shared = sum(b - a for kind, a, b, _, _ in steps if kind == "equal")
        if shared >= LEAST_SHARED * max(len(best), 1) and all(m in words for m in MARKS[name]):
            changes = [f"-{w}" for kind, a, b, _, _ in steps if kind != "equal" for w in best[a:b]]
            changes += [f"+{w}" for kind, _, _, a, b in steps if kind != "equal"
                        for w in words[a:b]]
            return name, saved, " ".join(changes)
    return None


def notices(text: str) -> list[tuple[int, int]]:
    """The sentences that mention a license, as ranges of characters."""
    out: list[tuple[int, int]] = []
    if not MENTION.search(text):
        return out
    start = 0
    for end in [*(m.end() for m in SENTENCE_END.finditer(text)), len(text)]:
        if MENTION.search(text, start, end):
            lead = len(text[start:end]) - len(text[start:end].lstrip())
            out.append((start + lead, start + len(text[start:end].rstrip())))
        start = end
    return out


@lru_cache(maxsize=1)
def _known_runs() -> dict[tuple[str, ...], frozenset[str]]:
    """The licenses whose text holds each run of words."""
    runs = {}
    for name, text in license_texts().items():
        words = WORD.findall(text.lower())
        for run in zip(*(words[k:] for k in range(RUN))):
            runs.setdefault(run, set()).add(name)
    return {run: frozenset(names) for run, names in runs.items()}


def legal_passages(text: str) -> list[tuple[int, int]]:
    """Start and end of every passage that seems to be taken from a license text."""
    known = _known_runs()
    spans = [m.span() for m in WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in spans]
    passages: list[list] = []  # first word, end, words held by the license, licenses left
    for at, run in enumerate(zip(*(words[k:] for k in range(RUN)))):
        if names := known.get(run):
            last = passages[-1] if passages else None
            if last and at <= last[1] + MOST_BETWEEN and last[3] & names:
                last[2] += at + RUN - max(at, last[1])
                last[1], last[3] = at + RUN, last[3] & names
            else:
                passages.append([at, at + RUN, RUN, names])
    return [(spans[at][0], spans[end - 1][1]) for at, end, held, _ in passages
            if held >= LEAST_WORDS and held >= LEAST_SHARED * (end - at)]


@lru_cache(maxsize=256)
def closest_text(passage: str) -> tuple[str, int, str] | None:
    """License, bytes saved and changed words of a passage; None if no license text is confirmed.

    Of the texts that save about the most bytes, the one with the fewest changed words wins, then
    the shortest, which has the least besides.
    """
    alone, words, texts = _size(passage), WORD.findall(passage.lower()), license_texts()
    saved = {name: alone - _size(passage, text) for name, text in texts.items()}
    most, confirmed = max(saved.values()), []
    for name in (n for n in texts if saved[n] > 0 and saved[n] >= CLOSE * most):
        own = WORD.findall(texts[name].lower())
        steps = SequenceMatcher(None, own, words, False).get_opcodes()
        if sum(b - a for kind, a, b, _, _ in steps if kind == "equal") >= LEAST_SHARED * len(words):
            steps = steps[steps[0][0] == "delete":len(steps) - (steps[-1][0] == "delete")]
            changes = [f"-{w}" for kind, a, b, _, _ in steps if kind != "equal" for w in own[a:b]]
            changes += [f"+{w}" for kind, _, _, a, b in steps if kind != "equal" for w in words[a:b]]
            confirmed.append((len(changes), len(texts[name]), name, " ".join(changes)))
    if not confirmed:
        return None
    _, _, name, changes = min(confirmed)
    return name, saved[name], changes


def scan(text: str) -> list[tuple[str, int, int, int, str]]:
    """``license, start, end, saved_bytes, changes`` of all notices; of two that overlap, the longer."""
    if not LEGAL.search(text):
        return []
    found = [(notice[0], a, b, *notice[1:]) for a, b in legal_passages(text)
             if (notice := closest_text(text[a:b]))]
    found += [(notice[0], a, b, *notice[1:]) for a, b in notices(text)
              if (notice := recognise(text[a:b]))]
    found += [(m[1], *m.span(), 0, "") for m in SPDX.finditer(text)]
    found += [("MIT" if m[1] else f"BSD-{m[2]}-Clause", m.start() + len(m[0]) - len(m[0].lstrip()),
               m.start() + len(m[0].rstrip()), 0, "") for m in TITLE.finditer(text)]
    kept: list[tuple] = []
    for row in sorted(found, key=lambda r: (r[1], -r[2])):
        if kept and row[1] < kept[-1][2]:
            if row[2] - row[1] > kept[-1][2] - kept[-1][1]:
                kept[-1] = row
        else:
            kept.append(row)
    return kept


def license_notices(docs: DataFrame) -> DataFrame:
    """``doc_id, license, start, end, saved_bytes, changes`` for every notice that is recognised.

    ``start`` and ``end`` are characters of the text, the end excluded. ``saved_bytes`` is 0 for
    titles and SPDX lines, whose ``license`` is the expression as written. A row of ``docs (doc_id,
    text, ...)`` gives a row per notice; null and empty texts and texts without a notice give
    none. Repeated rows are each scanned, and other columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, *found) for doc_id, text in zip(batch["doc_id"], batch["text"])
                    for found in scan(text)]
            out = pd.DataFrame(rows, columns=["doc_id", "license", "start", "end", "saved_bytes",
                                              "changes"])
            yield out.astype({"doc_id": batch["doc_id"].dtype})

    limit_batches(docs.sparkSession)
    id_type = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").where("text IS NOT NULL").mapInPandas(
        run, f"doc_id {id_type}, license string, start long, end long, saved_bytes long, "
             "changes string")
