"""Operators on documents against plain Python on small made-up tables."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from rows import documents, texts
from tokenizers import Tokenizer

from cohortlens.llm.bpe import decode_ids, encode_texts
from cohortlens.llm import lines
from cohortlens.llm.lines import LineIndex
from cohortlens.llm.near_duplicates import near_duplicates
from cohortlens.llm.packing import fewest_possible, pack_documents, solve
from cohortlens.llm.quality import clean_by_lines
from cohortlens.llm.queries import tokenizer
from cohortlens.llm.repeats import remove_repeats
from cohortlens.llm.token_files import read_documents, read_token_files, seek_table, with_corpus_starts, write_token_files

WORD_FILE, BYTE_FILE = "word_bpe_49k.json", "byte_bpe_50k.json"


def ids_of(file, text):
    return Tokenizer.from_file(tokenizer(file)).encode(text or "", add_special_tokens=False).ids


def test_encoding_and_decoding_equal_the_tokenizer(spark):
    found = decode_ids(encode_texts(documents(spark), tokenizer(BYTE_FILE)), tokenizer(BYTE_FILE)).collect()
    for row in found:
        assert row.ids == ids_of(BYTE_FILE, texts()[row.doc_id]) and row.text == (texts()[row.doc_id] or "")


def test_token_files_give_back_every_document(spark, tmp_path):
    write_token_files(documents(spark), str(tmp_path / "t"), tokenizer(WORD_FILE), 2, file_bytes=2000)
    start = 0
    for row in sorted(with_corpus_starts(read_token_files(spark, str(tmp_path / "t"))).collect(), key=lambda r: r.doc_id):
        ids = np.array([*ids_of(WORD_FILE, texts()[row.doc_id]), 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32, bytes(row.ids)) == (start, len(ids), zlib.crc32(ids.tobytes()), ids.tobytes())
        start += len(ids)
    content = next(p for p in (tmp_path / "t").iterdir() if p.name.startswith("part")).read_bytes()
    last = seek_table(content)["id"][-1]
    assert [k for k, _ in read_documents(content, lambda table: table["id"] == last)] == [len(seek_table(content)) - 1]
    with pytest.raises(Exception):
        list(read_documents(bytes([content[0] ^ 1]) + content[1:]))


@pytest.mark.parametrize("items", [[9, 8, 2, 1], [7, 6, 5, 4, 3, 3, 2], [1] * 25, [10, 10, 5, 5], [6, 6, 6, 4, 4, 2, 2]])
def test_packings_are_optimal(items):
    def best(left, bins):
        if not left:
            return len(bins)
        options = [best(left[1:], sorted([*bins[:k], room - left[0], *bins[k + 1:]])) for k, room in enumerate(bins)
                   if room >= left[0] and room not in bins[:k]]
        return min([*options, best(left[1:], sorted([*bins, 10 - left[0]]))] if len(bins) < len(items) else options)
    found = sum(p.repeats for p in solve(Counter(items), 10))
    assert found == (3 if items == [1] * 25 else best(sorted(items, reverse=True), [])) >= fewest_possible(Counter(items), 10)


def test_packed_pieces_fill_sequences_without_gaps(spark):
    rows = pack_documents(documents(spark), tokenizer(WORD_FILE), 1, capacity=256).collect()
    places, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for used in places.values():
        ends = np.cumsum([length for _, length in sorted(used)])
        assert [offset for offset, _ in sorted(used)] == [0, *ends[:-1]] and ends[-1] <= 256
    for key, text in enumerate(texts()):
        ids = np.array([*ids_of(WORD_FILE, text), 1], "<u4")
        assert sorted(pieces[key]) == [(k, at, len(ids[at:at + 256]), zlib.crc32(ids[at:at + 256].tobytes()))
                                       for k, at in enumerate(range(0, len(ids), 256))]


def test_repeated_passages_equal_a_search_of_every_string(spark):
    raw, first = [(t or "").encode() for t in texts()], {}
    for key, text in enumerate(raw):
        for k in range(len(text) - 49):
            first.setdefault(text[k:k + 50], key)
    for row in remove_repeats(documents(spark)).collect():
        text = raw[row.doc_id]
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 49):
            if first[text[k:k + 50]] < row.doc_id:
                gone[k:k + 50] = True
        assert (row.n_bytes, row.n_removed, bytes(row.kept)) == (len(text), gone.sum(), np.frombuffer(text, np.uint8)[~gone].tobytes())


def test_texts_that_share_an_id_lose_only_their_own_repeats(spark):
    first, passage, other = texts()[0], " ".join(f"p{k}" for k in range(40)), " ".join(f"other{k}" for k in range(30))
    rows = [(1, first), (1, passage), (5, first), (5, other), (5, "short"), (5, f"{other[::-1]}{passage}"), (5, other), (None, first),
            (7, f"{passage}7"), (7, "brief")]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = [(1, first), (1, passage), (5, ""), (5, other), (5, "short"), (5, other[::-1]), (5, other), (None, first), (7, "7"), (7, "brief")]
    assert Counter((r.doc_id, bytes(r.kept).decode()) for r in found) == Counter(left)


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    sets = [shingles(t) for t in texts()]
    component = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b in range(a):
            if one and 100 * len(one & sets[b]) >= 85 * len(one | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = [new if c == old else c for c in component]
    found = near_duplicates(documents(spark), shingle_words=3, min_percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        k: (len(s), component[k], component[k] == k) for k, s in enumerate(sets)}


def lines_left(rows):
    """Texts by id without the lines of 40 characters and more that five documents hold, but for the last one."""
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})
    holders = defaultdict(set)
    for k, text in rows.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(k)
    common = lambda k, line: len(key(line)) >= 40 and len(holders[key(line)]) >= 5 and max(holders[key(line)]) != k
    return {k: "\n".join(x for x in (text or "").split("\n") if not common(k, x)) for k, text in rows.items()}


def test_line_index_can_undo_insertions(spark):
    table, index = documents(spark), LineIndex.create(spark)
    index.insert(table.where("doc_id % 2 = 0"))
    index.insert(table.where("doc_id % 2 = 1"))
    assert {r.doc_id: r.text for r in index.clean(table).collect()} == lines_left(dict(enumerate(texts())))
    index.delete(table.where("doc_id >= 15"))
    rest = {k: t for k, t in enumerate(texts()) if k < 15}
    assert {r.doc_id: r.text for r in index.clean(table.where("doc_id < 15")).collect()} == lines_left(rest)


def test_deleted_lines_take_no_others_with_them(spark, monkeypatch):
    monkeypatch.setattr(lines, "REFERENCES_PER_SHARD", 30_000)  # so the shards are dealt anew on the way
    batch = lambda name, first, count: spark.createDataFrame(
        [(first + k, "\n".join(f"line {n} of the {name} part, long enough to count" for n in range(k * 1000, k * 1000 + 1000)))
         for k in range(count)], "doc_id long, text string")
    small, large = batch("small", 0, 20), batch("large", 100, 60)
    index = LineIndex.create(spark)
    for change, table in ((index.insert, small), (index.insert, large), (index.delete, large), (index.insert, large),
                          (index.insert, batch("small", 200, 20))):
        change(table)
    assert index.shards > 1
    assert Counter((r.n, r.last >= 200) for r in index.counts().collect()) == {(2, True): 20_000, (1, False): 60_000}


def test_quality_counts(spark):
    for row in clean_by_lines(documents(spark)).collect():
        text = texts()[row.doc_id] or ""
        words = text.encode().split()
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
        lines = [x for x in text.encode().split(b"\n") if x.split()]
        assert (row.n_words, row.n_repeat_words, row.n_dup_lines) == (len(words), len(repeated), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert row.kept <= (not row.base_failed)


@pytest.mark.parametrize("line", [
    *[f"Home {mark} News {mark} Shop {mark} About {mark} Help." for mark in "|>•·»"], "Home • News · Shop • About • Help.",
    "!!!! ????", "！！！！ ？？？？", "A line that ends without a closing mark", "It stops in the middle,", "We pay $$$ and more $$$.",
    "Please read our Privacy Policy."])
def test_a_line_that_breaks_one_rule_is_removed(spark, line):
    good = ["Plain words end here.", 'They said "it works."', "", "这是一个句子。", "ประโยคไทย", "Why (or why not)?  "]
    row = clean_by_lines(documents(spark, ["\n".join([*good[:3], line, *good[3:]])])).first()
    assert (row.n_failed_lines, row.text) == (1, "\n".join(good))


def test_empty_tables_give_empty_results(spark):
    none, file = documents(spark, []), tokenizer(WORD_FILE)
    index = LineIndex.create(spark)
    index.insert(none)
    for found in (near_duplicates(none), remove_repeats(none), index.clean(none), clean_by_lines(none), pack_documents(none, file, 1),
                  encode_texts(none, tokenizer(BYTE_FILE))):
        assert found.count() == 0
