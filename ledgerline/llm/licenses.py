"""License notices in whole files, found with a positional index of rare license words.

Every template has a notice text and the key phrases that it must contain.  Of each key phrase
the word that is rarest in the whole corpus is looked up in a file; where it stands, the
template's other words are compared at their relative positions.  A label holds only where a
complete key phrase stands; the share of the notice around it that is in place is the score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.contamination import term_counts
from ledgerline.llm.postings import Batches
from ledgerline.llm.texts import ALPHANUMERIC, LOWER, Lookup, hash_of, slices, word_hashes, words


class Template(NamedTuple):
    label: str
    notice: str  #: words of the usual notice
    key: str  #: the phrase in it that must stand
    base: bool = False  #: counted in ``n_base``


TEMPLATES = (
    Template("mit", "released under the mit license", "under the mit license", True),
    Template("apache-2", "licensed under the apache license version 2 0", "apache license version 2", True),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc", True),
    Template("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Template("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Template("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Template("agpl-3", "under the gnu affero general public license version 3", "gnu affero general public license"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby granted free of charge to any person"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("cc0", "dedicated to the public domain under cc0 1 0", "under cc0"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)


def license_notices(documents: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Per document row: ``doc_id``, word count, places of base phrases, base labels, all labels and a score.

    A null or empty text has no words, no places, empty labels and score 0.
    """
    documents = documents.select("doc_id", "text")
    hashed = [(np.array([hash_of(w) for w in t.notice.split()], np.uint64), np.array([hash_of(w) for w in t.key.split()], np.uint64)) for t in templates]
    terms = Lookup(np.concatenate([x for pair in hashed for x in pair]))
    counts = term_counts(documents, terms)
    anchors = [int(np.argmin(counts[np.searchsorted(terms.hashes, key)])) for _, key in hashed]
    offsets = [next(i for i in range(len(t.notice.split())) if t.notice.split()[i:][: len(t.key.split())] == t.key.split()) for t in templates]

    def scan(batches: Batches) -> Batches:
        for part in slices(batches):
            data = LOWER[part.data]
            found = words(data, part.start, ALPHANUMERIC)
            hashes = word_hashes(data, found)
            at, term = terms.find(hashes)
            n = len(part.start) - 1
            base, first, last, score = np.zeros(n, np.int64), np.full(n, len(hashes)), np.full(n, -1), np.zeros(n)
            labels: list[tuple[set, set]] = [(set(), set()) for _ in range(n)]
            for template, (notice, key), anchor, offset in zip(templates, hashed, anchors, offsets, strict=True):
                begin = at[terms.hashes[term] == key[anchor]] - anchor
                owner = np.searchsorted(found.first, begin + anchor, "right") - 1
                inside = (begin >= found.first[owner]) & (begin + len(key) <= found.first[owner + 1])
                begin, owner = begin[inside], owner[inside]
                whole = (hashes[begin[:, None] + np.arange(len(key))] == key).all(1)
                begin, owner = begin[whole], owner[whole]
                places = begin[:, None] - offset + np.arange(len(notice))
                within = (places >= found.first[owner][:, None]) & (places < found.first[owner + 1][:, None])
                share = ((hashes[np.clip(places, 0, len(hashes) - 1)] == notice) & within).mean(1) if len(begin) else np.zeros(0)
                np.maximum.at(score, owner, share)
                if template.base:
                    np.add.at(base, owner, 1)
                    np.minimum.at(first, owner, begin - found.first[owner])
                    np.maximum.at(last, owner, begin - found.first[owner])
                for row in np.unique(owner).tolist():
                    labels[row][1].add(template.label)
                    if template.base:
                        labels[row][0].add(template.label)
            joined = [[",".join(sorted(x[k])) for x in labels] for k in (0, 1)]
            none = base == 0
            yield pa.RecordBatch.from_arrays(
                [part.rows.column("doc_id"), pa.array(np.diff(found.first)), pa.array(base), pa.array(first, mask=none), pa.array(last, mask=none), *map(pa.array, joined), pa.array(score)],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    ids = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(scan, f"doc_id {ids}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def licenses_query(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return license_notices(spark.read.parquet(f"{folder}/documents.parquet"))
