"""Conversation repair, prefix trees and token files against plain searches; all rows are made up for the tests."""

import hashlib
import os
import random
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salescope.llm import queries, records, repair
from salescope.llm.order import joined_sha256
from salescope.llm.prefixes import prefix_tree

TURNS = "conv_id long, turn long, role string, text string, place string, node long, conversation long"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_edits(codes):
    """The cheapest edits by trying all of them, with at most two insertions before each turn and at the end."""
    found = []
    choices = ["".join(p) for k in range(3) for p in product("I", repeat=k)]
    for inserted in product(choices, repeat=len(codes) + 1):
        for edits in product("KRD", repeat=len(codes)):
            cost, audit, said = 0, "", [""]
            for i, code in enumerate([*codes, None]):
                audit, cost, said = audit + inserted[i], cost + 5 * len(inserted[i]), [s + "".join(x) for s in said for x in product("ua", repeat=len(inserted[i]))]
                if code is None:
                    break
                audit += edits[i]
                if edits[i] == "D":
                    cost += 2
                    continue
                cost += (edits[i] == "R") + 5 * code.isupper() + 1000 * (code == "x")
                said = [s + x for s in said for x in (code.lower() if edits[i] == "K" else "ua")]
            if any((s.removeprefix("s") or "-" if s else "") in ("", "ua" * (len(s) // 2)) for s in said):
                found.append((cost, audit))
    return min(found)


def test_edits_are_the_cheapest():
    rng = random.Random(3)
    for n in range(4):
        for _ in range(12):
            codes = "".join(rng.choice("suaoxSUAO") for _ in range(n))
            assert repair.cheapest_edits(codes) == plain_edits(codes), codes


def test_repair_reports_faults_and_mends_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 3, "assistant", "Yes."), (1, 3, "assistant", "Yes."), (1, 4, "user", "So"), (1, 5, "user", " \n"),
        (2, None, None, None), (3, 7, "user", "One."), (3, 2**62, "bot", "Two!"), (None, 1, "user", "Lost."), (4, 0, "assistant", "All alone."),
    ]
    mended = repair.repair_conversations(spark.createDataFrame([(*r, "x", 1, 2) for r in rows], TURNS))
    report = {r.conv_id: tuple(r)[1:] for r in mended.report.collect()}
    assert report == {1: (1, 1, 1, 1, 2, 6, "KKKDDD"), 2: (0, 1, 0, 0, 0, 2, "D"), 3: (2**62 - 8, 0, 0, 0, 1, 1, "KR"), 4: (0, 0, 0, 0, 0, 2, "D")}
    turns = [tuple(r) for r in mended.turns.orderBy("conv_id", "turn").select("conv_id", "role", "text").collect()]
    assert turns == [(1, "system", "Be kind."), (1, "user", "Hi?"), (1, "assistant", "Yes."), (3, "user", "One."), (3, "assistant", "Two!")]


def test_repair_does_not_depend_on_the_stretches(spark):
    """One long made-up conversation, with a very long text, searched whole and in stretches of seven turns."""
    rng = random.Random(5)
    rows = [(9, t, rng.choice(["user", "assistant", "assistant", "system"]), rng.choice(["Fine.", "Well", f"Turn {t}.", "", f"So {t}!" + " long" * 20_000 * (t == 8) + "."])) for t in range(60)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole, parts = (repair.repair_conversations(table, piece_turns=n) for n in (100, 7))
    assert whole.report.collect() == parts.report.collect()
    said = [[tuple(r) for r in x.turns.orderBy("turn").select("role", "text").collect()] for x in (whole, parts)]
    assert said[0] == said[1] and len(said[0]) > 10


def test_repair_digests_conversations_without_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello.")], "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in queries.digest_repairs(turns, spark.createDataFrame([(1,), (2,)], "conv_id long")).collect()}
    assert found[1].repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Hello.").hexdigest()
    assert tuple(found[2]) == (2, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def plain_tree(conversations):
    nodes = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for key, members in nodes.items():
        below = [k for k in nodes if k[: len(key)] == key]
        ends = sorted(c for c in members if len(conversations[c]) == len(key))
        out.append((
            min(members), len(key), min(nodes[key[:-1]]) if key else None, len(members), sum(len(k) == len(key) + 1 for k in below),
            sum(not any(k[:-1] == b and k for k in nodes) for b in below), sum((len(nodes[k]) - 1) * len(k[-1][1].encode()) for k in below if k),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out)


def test_prefix_tree_matches_plain_counts(spark):
    rng = random.Random(7)
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["a", "bé", ""])) for _ in range(rng.randrange(5))] for c in range(60)}
    conversations |= {c: [("user", "chain")] * 70 + [("user", str(c % 3))] * (c % 4) for c in range(100, 110)}
    rows = [(c, t if t else None, role or None, text or None, "x", 1, 2) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    found = prefix_tree(spark.createDataFrame(rows + [(None, 1, "user", "lost", "x", 1, 2)], TURNS), conversations=ids)
    assert sorted(map(tuple, found.collect())) == plain_tree(conversations)


def test_empty_tables_of_conversations(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_tree(empty).count() == 0
    mended = repair.repair_conversations(empty)
    assert mended.report.count() == mended.turns.count() == 0


def test_hashes_join_pieces_in_order(spark):
    pieces = spark.createDataFrame([(g, p, f"{g}é{p}") for g in range(5) for p in range(200)], "group long, place long, piece string").orderBy(F.rand(1))
    expected = {g: hashlib.sha256("--".join(f"{g}é{p}" for p in range(200)).encode()).hexdigest() for g in range(5)}
    assert {r.group: r.sha256 for r in joined_sha256(pieces, "--").collect()} == expected


def test_token_files_read_back(spark, scratch):
    texts = ["", None, "plain words, plain words", "it's  we'll\n\n  so'x ''s", "<|endoftext|>a<|endoftext|>", "ünï 🙂 日本語  x", "tab\tand \n line", "long text " * 30_000, "1234 5six"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(-5, "first", "x", 1), (None, "no id", "x", 1), (3, texts[3], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, file long").orderBy(F.rand(2))
    path = f"{scratch}/tokens"
    records.write_sequences(docs, path, VOCABULARY, end_id=2)
    library, start, expected = Tokenizer.from_file(VOCABULARY), 0, []
    for key, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((key, start, ids))
        start += len(ids)
    read = [(r.key, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in records.read_sequences(spark, path).orderBy("start").collect()]
    assert read == expected
    index = records.read_index(spark, path).collect()
    random.Random(1).shuffle(index)
    for row in index:
        with open(f"{path}/{records.DATA}/{row.file}", "rb") as stream:
            key, ids = records.read_record(stream, row.offset, row.length)
        assert (key, row.start, ids.tolist()) in expected and len(ids) == row.n_ids


def test_damaged_records_are_errors():
    record = records.frame(7, np.array([1, 2, 50_000], dtype="<u2"))
    key, ids, after = records.unframe(memoryview(record), 0)
    assert (key, ids.tolist(), after) == (7, [1, 2, 50_000], len(record))
    for at in range(len(record) - 1):
        bad = bytearray(record)
        bad[at] ^= 1
        with pytest.raises((ValueError, records.struct.error)):
            records.unframe(memoryview(bytes(bad)), 0)


def test_token_files_of_an_empty_table(spark, scratch):
    records.write_sequences(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", VOCABULARY, end_id=2)
    assert records.read_sequences(spark, f"{scratch}/none").count() == 0


def test_token_files_of_documents(spark):
    from conftest import data_root

    found = queries.token_files(spark, data_root("sf0.001")).orderBy("doc_id").collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root('sf0.001')}/documents.parquet").collect()}
    library, start = Tokenizer.from_file(VOCABULARY), 0
    assert [r.doc_id for r in found] == sorted(texts)
    for r in found:
        ids = np.array([*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert tuple(r)[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
