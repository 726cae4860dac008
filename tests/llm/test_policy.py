"""Licenses that texts state, against a plain count. The texts are made up or generated."""

from __future__ import annotations

import os
import re

import pytest

from tidemark.llm.jobs import license_policy
from tidemark.llm.policy import license_coverage

NAMES = {"MIT": "mit license", "Apache-2.0": "apache license, version 2.0", "GPL-3.0": "gnu general public license, version 3",
         "CC-BY-NC-4.0": "cc by-nc 4.0"}


def plain(texts) -> dict:
    """Looks for whole phrases in the text with its white space evened out."""
    phrases = {name: [f"{verb} under {the}{phrase}" for verb in ("licensed", "released") for the in ("", "the ")] for name, phrase in NAMES.items()}
    phrases["all-rights-reserved"] = ["all rights reserved"]
    found = {}
    for text in texts:
        even = f" {re.sub('[ \t\n\r]+', ' ', text or '')} ".lower()
        for name, wanted in phrases.items():
            places = [(at, at + len(p)) for p in wanted for at in range(len(even)) if even.startswith(p, at)]
            if any(not even[a - 1].isalnum() and not even[b].isalnum() for a, b in places):
                documents, words = found.get(name, (0, 0))
                found[name] = documents + 1, words + len(re.findall("[^ \t\n\r]+", text))
    return found


def as_dict(df) -> dict:
    return {r.license: (r.documents, r.words) for r in df.collect()}


def test_statements_and_mere_names(spark):
    texts = ["Licensed  under\nthe MIT\tLicense.", "the MIT License", "unlicensed under the MIT License", "released under MIT Licenses",
             "(released under CC BY-NC 4.0) ALL RIGHTS\r\nRESERVED", "licensed under Apache License, Version 2.01", None, "", "é all rights reserved",
             "licensed under the the MIT License", "licensed under Apache License, Version 2x0", "All rights reserved all rights reserved"]
    docs = spark.createDataFrame([(t, "x") for t in texts * 2], "text string, license string")
    assert as_dict(license_coverage(docs)) == plain(texts * 2) and len(plain(texts)) == 3
    assert license_coverage(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_against_a_plain_count(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    texts = [r.text for r in spark.read.parquet(f"{path}/documents.parquet").select("text").collect()]
    texts = [t for t in texts if t and re.search("(?i)under|reserved", t)]
    found = as_dict(license_policy(spark, path))
    assert found == plain(texts) and found
