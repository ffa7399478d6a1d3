"""The corpus jobs as they are run, over whole tables, against plain Python versions."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelscope.llm import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def rows(spark, folder):
    return sorted(spark.read.parquet(f"{folder}/documents.parquet").collect(), key=lambda r: r.doc_id)


@pytest.fixture(scope="module")
def texts(rows):
    return {r.doc_id: r.text or "" for r in rows}


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def test_source_mix_meets_targets_worked_out_by_hand(spark, folder, rows):
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.source] += len((r.text or "").encode().split())
    weight = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), 100 * [3, 1, 2]))
    target, open_, left = {}, set(sizes), 1.5 * sum(sizes.values())
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]} or open_
        target |= {s: min(share[s], 2 * sizes[s]) for s in full}
        open_, left = open_ - full, left - sum(target[s] for s in full)
    got = jobs.source_mix(spark, folder).collect()
    of, taken = {r.doc_id: r.source for r in rows}, Counter()
    for r in got:
        assert r.target == pytest.approx(target[of[r.doc_id]]) and r.source_size == sizes[of[r.doc_id]]
        taken[of[r.doc_id]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes) and len(got) == len(rows)


def test_repeated_passages_and_shared_lines(spark, folder, texts):
    seen, first, passages, lines = set(), {}, {}, {}
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    for i, text in texts.items():
        data = text.encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 99):
            mark = hashlib.blake2b(data[at:at + 100], digest_size=12).digest()
            if mark in seen:
                gone[at:at + 100] = True
            seen.add(mark)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone[:-1]])
        passages[i] = (len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), sha(kept))
        for line in text.split("\n"):
            first.setdefault(key(line), i)
        kept = [x for x in text.split("\n") if len(key(x)) < 10 or first[key(x)] == i]
        lines[i] = (text.count("\n") + 1, text.count("\n") + 1 - len(kept), sha("\n".join(kept)))
    assert {r.doc_id: tuple(r)[1:] for r in jobs.repeated_passages(spark, folder).collect()} == passages
    assert {r.doc_id: tuple(r)[1:] for r in jobs.shared_lines(spark, folder).collect()} == lines


def test_certain_secrets(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    kinds = {
        "assign": (r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"""
                   r"""|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
        "access": ("(AKIA[A-Z0-9]+)", 16), "hex": ("([0-9a-f]+)", 32)}
    want = {}
    for i, text in texts.items():
        found = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, (pattern, least)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, text) if len(m[1]) >= least]
        want[i] = (*(sum(n == k for _, n, _ in found) for k in range(3)), sha(",".join(x for *_, x in sorted(found))))
    got = {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in jobs.secret_spans(spark, folder).collect()}
    assert got == want and any(sum(x[:3]) for x in want.values())


def test_captures_of_pages(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    last = {html: i for i, html in sorted(pages.items())}
    got = {r.page_id: tuple(r)[1:] for r in jobs.warc_captures(spark, folder).collect()}
    assert got == {i: (len(h), base64.b32encode(hashlib.sha1(h).digest()).decode(), *(
        ("response", None) if last[h] == i else ("revisit", last[h]))) for i, h in pages.items()}


def test_packed_windows(spark, folder, texts):
    tokenizer = Tokenizer.from_str(jobs.vocabulary())
    pieces, windows = defaultdict(int), defaultdict(list)
    for r in jobs.packed_windows(spark, folder).collect():
        pieces[r.doc_id] += r.length
        windows[r.sequence_id].append((r.offset, r.length))
    assert pieces == {i: len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for i, t in texts.items()}
    for held in windows.values():
        ends = [a + n for a, n in sorted(held)]
        assert [a for a, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 2048
