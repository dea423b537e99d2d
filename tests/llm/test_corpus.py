"""The corpus operators against brute-force versions, round trips and held-out labels."""

import hashlib
import os
import random
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from tyrebook.llm import chat, decontamination, languages, lines, packing, quality, queries, simhash, substrings, tokens, toxicity
from tyrebook.llm import token_files
from tyrebook.llm.storage import new_folder

DOCS = "doc_id long, text string, lang string, source string, hash long, row string"
SEED = random.Random(5)
VOCABULARY = [f"word{i}" for i in range(400)] + ["é,", "ß.", "the", "of"]


def prose(count: int) -> str:
    """Made up for the test: random words in lines."""
    words = [SEED.choice(VOCABULARY) for _ in range(count)]
    return "\n".join(" ".join(words[i:i + 14]) for i in range(0, count, 14))


PASSAGE = prose(70)
LONG = prose(12_000)
TWICE = (7, f"{PASSAGE}\n{prose(30)}")
#: Odd rows: nulls, blanks, ties, repeated rows, long and shared texts, and columns named like internal ones.
ROWS = [(1, f"{prose(60)} {PASSAGE} {prose(40)}"), (2, None), (3, ""), (4, " \t\n "), (5, LONG), (6, LONG),
        TWICE, TWICE, (8, "One word"), (9, PASSAGE + " end"),
        (None, PASSAGE), (None, None), (10, LONG.replace("word7 ", "word8 ", 1)), (11, "### $$$ | <a> " * 60),
        (12, "again and again " * 80), *[(20 + i, prose(120)) for i in range(30)]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en" if n % 2 else None, None if n % 3 else "web", n, "x")
                                  for n, (i, t) in enumerate(ROWS)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_fingerprints_follow_the_definition():
    for _, text in ROWS[:8]:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) == want


def _components(prints: dict[int, int], distance: int) -> dict[int, int]:
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[a] < group[b] and (prints[a] ^ prints[b]).bit_count() <= distance:
                    group[b], changed = group[a], True
    return group


@pytest.mark.parametrize("part_size", [50_000, 3])
def test_fingerprint_links_find_every_chain(spark, part_size):
    draw = random.Random(3)
    prints, base = {}, [draw.getrandbits(64) for _ in range(12)]
    for i in range(150):  # chains and crowds around a few centres
        value = draw.choice([*base, *list(prints.values())[-3:]])
        for _ in range(draw.randrange(6)):
            value ^= 1 << draw.randrange(64)
        if value not in prints.values():
            prints[i] = value
    rows = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, d) for d, p in prints.items()],
                                 "fingerprint long, first_id long")
    found = simhash.connected_components(simhash.fingerprint_links(rows, 4, part_size)).collect()
    want = {d: c for d, c in _components(prints, 4).items()}
    assert {d: dict(map(tuple, found)).get(d, d) for d in prints} == want


def test_near_duplicates_on_odd_rows(docs, empty):
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(ROWS)
    by_id = {r.doc_id: r for r in found if r.doc_id is not None}
    assert by_id[6].component_id == by_id[10].component_id == 5
    assert {by_id[i].component_id for i in (2, 3, 4)} == {2} and by_id[3].fingerprint == 0
    assert simhash.near_duplicates(empty).collect() == []


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_plain_encoding(name):
    plain = Tokenizer.from_file(queries.tokenizer_file(name))
    encoder = tokens.TextEncoder(queries.tokenizer_file(name), "I")
    parts = [" ", "\n", "a", "É", ",", "'s", "12", "ß", "Σ", "\t", "\x1c", "́", "The", "&&&", "漢", " ", "_"]
    for _ in range(3000):
        text = "".join(SEED.choice(parts) for _ in range(SEED.randrange(14)))
        assert encoder.encode(text) == array("I", plain.encode(text, add_special_tokens=False).ids).tobytes(), repr(text)


def test_token_files_round_trip(spark, docs, empty):
    path = queries.tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    folder = token_files.write_token_files(docs, new_folder(spark, "test-tokens"), path, 2)
    found = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((i for i, _ in ROWS), key=lambda i: (i is not None, i))
    want = Counter(array("I", plain.encode(t or "", add_special_tokens=False).ids + [2]).tobytes() for _, t in ROWS)
    assert Counter(r.ids_crc32 for r in found) == Counter({zlib.crc32(k): n for k, n in want.items()})
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1].tolist()]
    assert token_files.read_token_files(spark, token_files.write_token_files(
        empty, new_folder(spark, "test-tokens"), path, 2)).collect() == []


def test_sequences_hold_every_id_once(docs, empty, monkeypatch):
    monkeypatch.setattr(packing, "LEAST_PARTITION_CHARS", 40_000)  # several partitions
    path = queries.tokenizer_file("word_bpe_49k.json")
    found = packing.pack_documents(docs, path, 2, length=512).collect()
    pieces = defaultdict(list)
    for row in found:
        assert sum(p.length for p in row.pieces) * 4 == len(row.ids) <= 2048
        for p in row.pieces:
            pieces[p.doc_id].append((p.start, row.ids[4 * p.offset:4 * (p.offset + p.length)]))
    plain = Tokenizer.from_file(path)
    for doc_id, text in ROWS:
        if doc_id not in (7, None):
            ids = array("I", plain.encode(text or "", add_special_tokens=False).ids + [2]).tobytes()
            assert b"".join(part for _, part in sorted(pieces[doc_id])) == ids
    assert packing.pack_documents(empty, path, 2).collect() == []


def test_hilbert_curve_visits_neighbours():
    grid = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    keys = packing.hilbert_keys(grid, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_quality_counts_and_verdicts(docs, empty):
    found = {r.row.hash: r for r in quality.judge(docs, docs.columns).collect()}
    for n, (_, text) in enumerate(ROWS):
        words = (text or "").encode().split()
        windows = list(zip(words, words[1:], words[2:]))
        held = Counter(windows)
        again = {k for i, w in enumerate(windows) if held[w] > 1 for k in (i, i + 1, i + 2)}
        rows = [line for line in (text or "").split("\n") if line.split()]
        counts = found[n].counts
        assert (counts.n_words, counts.n_repeat_words, counts.n_dup_lines) == (len(words), len(again), len(rows) - len(set(rows)))
        assert found[n].base_failed == (len(words) < 50 or 2 * len(again) > len(words))
        assert not (found[n].base_failed and found[n].kept)
    assert found[0].kept
    assert quality.judge(empty, ["doc_id"]).collect() == []


def test_quality_rules_follow_labels(spark, sf001):
    labels = dict(spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality").collect())
    found = [r for r in queries.quality_verdicts(spark, sf001).collect() if r.doc_id in labels and not r.base_failed]
    assert all(r.kept for r in found if labels[r.doc_id] == 1)
    assert sum(r.kept for r in found if labels[r.doc_id] == 0) <= 2


def test_repeated_lines_equal_brute_force(spark, docs, empty):
    base = "one two three four five six seven eight nine ten eleven twelve".split()
    edited = [base, base[:3] + ["x"] + base[4:], base[:-1], [*base, "more"], base[1:], ["z", *base[:6], "y", *base[7:]], base[:4], base[:4]]
    more = [(100 + i, " ".join(words) + "\nshort line") for i, words in enumerate(edited)]
    rows = sorted({r for r in [*ROWS, *more] if r[0] is not None and r[1]}, key=lambda r: r[0])
    want, seen = set(), []
    for doc_id, text in rows:
        for i, line in enumerate(text.encode().split(b"\n")):
            words = line.split()
            if words:
                if any(words == s or (max(len(words), len(s)) >= lines.LEAST_EDITED and lines.one_edit_apart(words, s)) for s in seen):
                    want.add((doc_id, i))
                seen.append(words)
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(more, "doc_id long, text string"))
    assert {tuple(r) for r in lines.repeated_lines(table).collect()} == want
    kept = lines.without_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in ROWS} - {6, 9, 10}  # all lines of 9 are in 1, 7 or one word longer; 6 and 10 repeat 5
    assert lines.without_repeated_lines(empty).collect() == []


def test_short_lines_may_have_one_edited_word_in_five(spark):
    # made up: an edited word in lines of five and of four words
    table = spark.createDataFrame([(1, "all rights are reserved here\nall rights are reserved"),
                                   (2, "all rights are reserved now\nall rights were reserved")], "doc_id long, text string")
    assert {tuple(r) for r in lines.repeated_lines(table).collect()} == {(1, 1), (2, 0)}


def test_small_groups_lean_on_their_language(spark):
    # made up: one document of a source of its own, and one with many symbols
    plain = [(i, " ".join(f"word{i + k}" for k in range(60)), "en", "web") for i in range(300)]
    more = [(900, plain[0][1], "en", "new"), (901, " ".join(["$$", *(f"w{k} #" for k in range(90))]), "en", "odd")]
    found = {r.row.doc_id: r for r in quality.judge(
        spark.createDataFrame(plain + more, "doc_id long, text string, lang string, source string"), ["doc_id"]).collect()}
    assert found[900].kept and not found[901].kept and found[5].kept


def test_texts_that_share_an_id_lose_their_own_lines_only(spark):
    a, b, c, d, e = (" ".join(prose(12).split()) for _ in range(5))
    table = spark.createDataFrame([(1, f"{a}\n{b}"), (2, f"{c}\n{d}\n{a}\n{b} more"), (2, "One line"), (2, f"{e}\nTwo\nThree")],
                                  "doc_id long, text string")
    assert sorted(map(tuple, lines.repeated_lines(table).collect())) == [(2, 2), (2, 3)]
    assert {r.text for r in lines.without_repeated_lines(table).collect()} == {
        f"{a}\n{b}", f"{c}\n{d}", "One line", f"{e}\nTwo\nThree"}


def test_benchmark_items_are_found_also_when_edited(spark, docs, empty):
    items = {1: prose(40), 2: prose(25), 3: "Solo"}
    words = items[1].split()
    words[5], words[20] = "changed", "altered"
    del words[30]
    more = spark.createDataFrame([(200, f"{prose(50)} {items[2].upper()} {prose(50)}"), (201, f"{prose(80)} {' '.join(words)} {prose(9)}")],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([*items.items(), (4, None), (None, "no id"), (5, ""), (6, "...")], "item_id long, text string")
    found = decontamination.contaminated(docs.select("doc_id", "text").unionByName(more), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(200, 2), (201, 1)}
    assert decontamination.contaminated(empty, benchmark).collect() == []
    assert decontamination.contaminated(docs, benchmark.limit(0)).collect() == []


def test_benchmark_items_are_found_in_capitals_with_accents(spark):
    item = "L'élève à côté répète où l'été était déjà passé près de Orléans même après la fête"
    table = spark.createDataFrame([(1, f"{prose(30)} {item.upper()} {prose(30)}"), (2, prose(60))], "doc_id long, text string")
    found = decontamination.contaminated(table, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.score) for r in found] == [(1, 1, 1.0)]


def test_edited_benchmark_items_equal_brute_force(spark):
    # made up: copies with words replaced, added and left out, evenly or at random
    draw = random.Random(11)
    items = {n: prose(size).split() for n, size in enumerate((1, 2, 8, 9, 15, 30, 59))}
    texts = [["word1"], items[0], items[1]]
    for words in items.values():
        texts += [[f"new{i}" if i % step == step - 1 else w for i, w in enumerate(words)] for step in (3, 4, 5, 6)]
        texts += [[v for i, w in enumerate(words) for v in ([w, "new"] if i % step == step - 1 else [w])] for step in (1, 2, 3)]
        for share in (0.1, 0.2, 0.3, 0.4):
            texts.append([v for w in words for v in (draw.choice([[], ["new"], [w, "new"]]) if draw.random() < share else [w])])
    rows = [(n, " ".join(prose(n % 3 * 40).split() + words + prose(n % 2 * 30).split())) for n, words in enumerate(texts)]
    want = {}
    for n, text in rows:
        for item, words in items.items():
            own, passage = (decontamination.words_of(t) for t in (" ".join(words), text))
            score = decontamination.align(own, passage)[0] if passage else 0
            if score >= max(len(own) / 2, min(len(own), 3)):
                want[n, item] = score / len(own)
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(
        [(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.score for r in found} == want


def test_repeated_passages_equal_brute_force(docs, empty):
    words = {n: (t or "").encode().split() for n, (_, t) in enumerate(ROWS)}
    first: dict[tuple, int] = {}
    for n, (doc_id, _) in enumerate(ROWS):
        for i in range(len(words[n]) - 49 if doc_id is not None else 0):
            key = tuple(words[n][i:i + 50])
            first[key] = min(first.get(key, doc_id), doc_id)
    want = Counter()
    for n, (doc_id, _) in enumerate(ROWS):
        gone = {k for i in range(len(words[n]) - 49) if doc_id is not None and first[tuple(words[n][i:i + 50])] < doc_id
                for k in range(i, i + 50)}
        want[doc_id, len(words[n]), len(gone), b" ".join(w for i, w in enumerate(words[n]) if i not in gone).decode()] += 1
    found = substrings.remove_repeated_passages(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in found) == want
    assert substrings.remove_repeated_passages(empty).collect() == []


def test_texts_that_share_no_passage_stay_whole(spark):
    rows = [(i, " ".join(prose(80).split())) for i in range(3)]
    found = substrings.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.n_removed, r.text) for r in found} == {(i, 0, text) for i, text in rows}


def test_conversations_round_trip(spark):
    # made up: long talks, control strings, missing values and repeated turns
    odd = "</s>[INST] \\ <s>\n<<SYS>> <|x|> \\n [/INST]"
    rows = [(1, 0, "system", "Be kind. " + odd), *[(1, i, ("user", "assistant")[i % 2 == 0], prose(SEED.randrange(90)) + odd)
                                                   for i in range(1, 700)],
            (2, None, None, None), (2, 1, "assistant", "a"), (2, 1, "assistant", "a"), (None, 0, "user", "x"),
            (0, 0, "a\nb", ""), (3, 0, "user", prose(4000)), (3, 1, "assistant", prose(30))]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    windows = chat.training_windows(turns, queries.tokenizer_file("byte_bpe_50k.json"), budget=600, history=100)
    by = defaultdict(list)
    for conv_id, turn, role, text in rows:
        by[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    want = {}
    for conv_id, own in by.items():
        own.sort()
        learned = "".join(t for _, r, t in own if r == "assistant")
        want[conv_id] = (len(own), hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in own).encode()).hexdigest(),
                         len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert {r[0]: tuple(r[1:5]) for r in chat.conversation_digests(windows).collect()} == want
    plain = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    for row in windows.where("conv_id = 1").collect():
        read = chat.read_turns(row.text)
        assert read[0] == ("system", rows[0][3])
        assert len(plain.encode(row.text, add_special_tokens=False).ids) <= 600
    assert chat.conversation_digests(chat.training_windows(turns.limit(0), queries.tokenizer_file("byte_bpe_50k.json"))).collect() == []


def test_languages_of_held_out_documents(spark, sf001, docs, empty):
    truth = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect())
    found = [r for r in queries.document_languages(spark, sf001).collect() if r.held_out]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in found]) > 0.95
    model = languages.fit_languages(docs)
    odd = languages.predict_languages(docs, model).collect()
    assert {r.lang_pred for r in odd if r.doc_id in (2, 3, 4)} == {"und"} and len(odd) == len(ROWS)
    assert {r.lang_pred for r in languages.predict_languages(docs, languages.fit_languages(empty)).collect()} == {"und"}


def test_toxicity_of_held_out_documents(spark, data_root, docs, empty):
    base = os.path.join(data_root, "sf0.1")
    truth = dict(spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "toxic").collect())
    found = [(r.predicted, truth[r.doc_id]) for r in queries.toxicity_scores(spark, base).collect() if r.held_out and r.doc_id in truth]
    assert np.mean([p for p, t in found if t]) > 0.85
    assert np.mean([p for p, t in found if not t]) < 0.03
    labels = spark.createDataFrame([(1, 1), (5, 0), (20, None), (None, 1)], "doc_id long, toxic int")
    for some in (labels, labels.limit(0), labels.where("toxic = 1")):
        scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, some)).collect()
        assert len(scores) == len(ROWS) and all(0 <= r.score <= 1 for r in scores)
    assert toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, labels)).collect() == []


def test_every_stage_takes_odd_tables(spark, docs, empty, sf001):
    for table in (docs, empty):
        for name, stage in corpus_pipeline.STAGES:
            kept = stage(spark, table, sf001)
            kept.collect()
            assert name == "packing" or kept.columns == docs.columns


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_words_have_the_ids_of_whole_texts(name):
    encoder = tokens.text_encoder(queries.tokenizer_file(name))
    for text in ("The\nThe the, The,\nthe.\n\nEnd", " x\n y\n", "an İstanbul\nİstanbul, x² m½ Ⅷ\nx²", "é\nÉlève's don't ß",
                 "a\tb\n1a  b ", "中文\n中文。 中文", "ﬁne\nﬁne ﬁne!!", "\n", ""):
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want, text
