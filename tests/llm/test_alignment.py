"""Token alignment against the tokenizer libraries and a walk along both sequences; all texts are made up."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
import tokenizers

from matchform.llm import sparse, token_alignment

from .conftest import prose

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), n) for n in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
TEXTS = [
    None, "", " ", "\n", "a", "  two  spaces ", "don't  stop\t\n\n now", "naïve café — 東京都 🙂🙂", "nul \0 and \x07 bell",
    "a<|endoftext|>b <|endoftext|>", "<s> </s> <unk> <0x41>", "its ▁ mark changes", "x" * 3000, "~ tilde ~~", "१२३ ½ ﬁ",
    *(prose(i, 60, ("en", "de")[i % 2]) for i in range(12)), prose(1, 20_000), prose(3, 60, "de"),
]


def byte_strings():
    """Bytes of every id of both vocabularies."""
    a = tokenizers.Tokenizer.from_file(FILES[0].replace("tiktoken", "json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(c): c for c in plain} | {chr(256 + n): c for n, c in enumerate(c for c in range(256) if c not in plain)}
    of_a = {i: bytes(shown[c] for c in token) for token, i in a.get_vocab().items() if token != "<|endoftext|>"}
    pieces = b.id_to_piece(list(range(b.get_piece_size())))
    of_b = [bytes([int(p[3:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return a, b, of_a, of_b


def walked(text, a, b, of_a, of_b):
    """A ids, B ids, links and groups of one text, token by token."""
    if not text:
        return [], [], [], []
    ids, pieces = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    if any(b"".join(of[i] for i in each) != (" " + text).encode() for of, each in ((of_a, ids), (of_b, pieces))):
        return [], [], [], []
    links, groups, i, j, left, right = [], [([], [])], 0, 0, 0, 0
    while i < len(ids) and j < len(pieces):
        links.append((ids[i], pieces[j]))
        step_a, step_b = left + len(of_a[ids[i]]), right + len(of_b[pieces[j]])
        if step_a <= step_b:
            groups[-1][0].append(ids[i])
            i, left = i + 1, step_a
        if step_b <= step_a:
            groups[-1][1].append(pieces[j])
            j, right = j + 1, step_b
        if step_a == step_b:
            groups.append(([], []))
    return ids, pieces, links, groups[:-1]


def test_statistics_equal_a_walk(spark, docs):
    tools = byte_strings()
    want = [walked(t, *tools) for t in TEXTS]
    counts = Counter(link for _, _, links, _ in want for link in links)
    highest = Counter()
    for (_, piece), n in counts.items():
        highest[piece] = max(highest[piece], n)
    got = {r.doc_id: r for r in token_alignment.link_statistics(docs(TEXTS).repartition(3), *FILES).collect()}
    assert len(got) == len(TEXTS)
    for i, (a, b, links, groups) in enumerate(want):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(groups), len(links)), TEXTS[i]
        assert r.n_group_links == sum(len(x) * len(y) for x, y in groups)
        assert r.n_best == sum(counts[link] == highest[link[1]] for link in links)
        assert r.count_sum == sum(counts[link] for link in links)
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert r.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if a else "")


def test_aligned_tokens_give_links_and_groups(spark, docs):
    tools = byte_strings()
    for r in token_alignment.aligned_tokens(docs(TEXTS), *FILES).collect():
        a, b, links, groups = walked(TEXTS[r.doc_id], *tools)
        assert (r.a_ids, r.b_ids) == (list(a), list(b))
        assert [(a[link.a], b[link.b]) for link in r.links] == links
        assert sum(link.bytes for link in r.links) == sum(len(tools[2][i]) for i in a)
        assert r.a_groups == [n for n, g in enumerate(groups) for _ in g[0]]
        assert r.b_groups == [n for n, g in enumerate(groups) for _ in g[1]]


def test_no_documents(spark, docs):
    assert not token_alignment.link_statistics(docs(["a"]).limit(0), *FILES).count()
    assert [r.n_a for r in token_alignment.link_statistics(docs([None, ""]), *FILES).collect()] == [0, 0]


def test_products_equal_dense_ones():
    rng = np.random.default_rng(1)
    left, right = rng.integers(0, 3, (9, 7)), rng.integers(0, 2, (7, 11))

    def rows(dense):
        row, column = np.nonzero(dense)
        return sparse.Rows(np.searchsorted(row, np.arange(len(dense) + 1)), column, dense[row, column], dense.shape[1])

    def dense(m):
        out = np.zeros((len(m.first) - 1, m.width), int)
        out[m.row, m.column] = m.value
        return out

    assert (dense(sparse.product(rows(left), rows(right))) == left @ right).all()
    assert (dense(sparse.transposed(rows(left))) == left.T).all()
    assert (sparse.product_size(rows(left), rows(right)) == (left > 0) @ (right > 0).sum(axis=1)).all()


def test_shared_groups_hold_all_pairs_of_a_group():
    with open(FILES[0], "rb") as ranks, open(FILES[1], "rb") as model:
        tools = token_alignment.Tokenizers(ranks.read(), model.read())
    found = tools.align(TEXTS)
    pairs = found.shared_groups()
    assert (found.a_group[pairs.row] == found.b_group[pairs.column]).all()
    assert (np.diff(pairs.first) == found.shared_group_links()).all()
