"""License notices in texts: fixed phrases, and templates with optional and replaceable regions."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a license wherever their words stand together.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: License wording as templates: ``(( ))`` may be left out, ``{{n}}`` stands for up to n words.
#: bsd, isc and mit-text are whole licenses; texts with other conditions don't fit them.
TEMPLATES = {
    "apache-2-notice": "licensed under the apache license version 2 0 ((the license)) "
    "((you may not use this file except in compliance with the license))",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met "
    "{{1}} redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer "
    "{{1}} redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer "
    "in the documentation and or other materials provided with the distribution "
    "(({{1}} all advertising materials mentioning features or use of this software must display the following acknowledgement "
    "this product includes software developed by {{20}})) "
    "(({{1}} neither the name of {{15}} nor the names of {{3}} contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission)) "
    "this software is provided by {{17}} and any express or implied warranties including but not limited to "
    "the implied warranties of merchantability and fitness for a particular purpose are disclaimed "
    "in no event shall {{15}} be liable for any direct indirect incidental special exemplary or consequential damages "
    "including but not limited to procurement of substitute goods or services loss of use data or profits or business interruption "
    "however caused and on any theory of liability whether in contract strict liability or tort including negligence or otherwise "
    "arising in any way out of the use of this software even if advised of the possibility of such damage",
    "creative-commons-notice": "licensed under ((a)) ((the)) ((creative commons)) cc by ((nc)) ((sa)) ((nd)) {{1}} 0",
    "gpl": "licensed under the ((terms of the)) gnu general public license ((as published by the free software foundation)) "
    "((either)) version {{1}}",
    "isc": "permission to use copy modify and ((or)) distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies "
    "the software is provided {{2}} and {{14}} disclaims all warranties with regard to this software "
    "including all implied warranties of merchantability and fitness in no event shall {{15}} be liable for "
    "any special direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits "
    "whether in an action of contract negligence or other tortious action arising out of or in connection with "
    "the use or performance of this software",
    "mit-notice": "released under the ((terms of the)) mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this {{3}} "
    "((and associated documentation files)) ((the software)) to deal in the {{3}} without restriction "
    "including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the {{3}} "
    "and to permit persons to whom the {{3}} is furnished to do so subject to the following conditions "
    "the above copyright notice and this permission notice ((including the next paragraph)) shall be included in "
    "all copies or substantial portions of the {{3}} "
    "the {{3}} is provided {{2}} without warranty of any kind express or implied including but not limited to "
    "the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall {{15}} be liable for "
    "any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with "
    "the {{3}} or the use or other dealings in the {{3}}",
    "mpl": "this source code form is subject to the terms of the mozilla public license v 2 0",
}

#: Byte to byte: A-Z in lower case, ASCII characters other than letters and digits as spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class Automaton:
    """Accepts the word sequences of one template.

    ``words[i]`` takes state i to i + 1 (None: any word); ``skips[i]`` are states reached
    from i without a word.  A template starts with mandatory words, ``lead``.
    """

    def __init__(self, markup: str):
        self.words: list[bytes | None] = []
        self.skips: dict[int, list[int]] = {}
        opened = 0
        for word in markup.replace("((", " (( ").replace("))", " )) ").split():
            if word == "((":
                opened = len(self.words)
            elif word == "))":
                self.skips.setdefault(opened, []).append(len(self.words))
            elif word.startswith("{{"):
                count = int(word[2:-2])
                for i in range(count):
                    self.skips.setdefault(len(self.words) + i, []).append(len(self.words) + count)
                self.words += [None] * count
            else:
                self.words.append(word.encode())
        fixed = min([*self.skips, len(self.words)])
        self.lead = b" " + b" ".join(self.words[:fixed]) + b" "

    def reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for state in self.skips.get(todo.pop(), ()):
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    def match(self, words: list[bytes], start: int) -> int:
        """End of the longest accepted sequence from ``start``, or -1."""
        states, end, at = self.reach({0}), -1, start
        while states:
            if len(self.words) in states:
                end = at
            if at == len(words):
                break
            states = self.reach({s + 1 for s in states if s < len(self.words) and self.words[s] in (None, words[at])})
            at += 1
        return end


def places(joined: bytes, phrase: bytes) -> Iterator[int]:
    """Word indexes at which ``phrase`` (with a space on each side) stands in ``joined``."""
    at = joined.find(phrase)
    index, seen = 0, 0
    while at >= 0:
        index += joined.count(b" ", seen, at)
        seen = at
        yield index
        at = joined.find(phrase, at + 1)


def license_notices(documents: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """The license wording of every document.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.
    Returns doc_id, n_words, n_base (places of all phrases), first_word and last_word
    (their smallest and largest start, null without any), base_labels and labels (with
    those of the templates; distinct, sorted, comma-joined) and score: the share of the
    document's words in license wording.  A null text is empty: no words, no labels,
    score 0.  Repeated rows are repeated results.
    """
    automata = {label: Automaton(markup) for label, markup in templates.items()}
    needles = {b" " + phrase.encode() + b" ": label for phrase, label in phrases.items()}

    def scan(text: str | None) -> tuple:
        words = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
        joined = b" " + b" ".join(words) + b" "
        starts, base, found, covered = [], set(), set(), set()
        for needle, label in needles.items():
            for at in places(joined, needle):
                starts.append(at)
                base.add(label)
                covered.update(range(at, at + needle.count(b" ") - 1))
        for label, automaton in automata.items():
            for at in places(joined, automaton.lead):
                if (end := automaton.match(words, at)) >= 0:
                    found.add(label)
                    covered.update(range(at, end))
        return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(base)), ",".join(sorted(base | found)), len(covered) / max(1, len(words)))

    names = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(*(scan(text.as_py()) for text in batch["text"])) if len(batch) else [()] * len(names)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(values, kind) for values, kind in zip(columns, types))], ["doc_id", *names])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
