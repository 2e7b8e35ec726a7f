"""Corpus operators against brute-force versions, on small made-up texts."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tempora.llm import chat, decontamination, jobs, mixing, near_duplicates, ngram_model, quality, quality_rules
from tempora.llm import repeated_passages, sharding, token_counts
from tempora.llm.graph import connected_components

ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "x " * 30_000), (905, "one"), (906, "é # | ß")]
DOCS = "doc_id long, text string"


def made_up(seed: int, docs: int = 120) -> list[tuple[int, str | None]]:
    """Texts of few distinct words that share passages, and the odd cases."""
    rng = random.Random(seed)
    passages = [" ".join(rng.choices("abcdefghijklmnop", k=70)) for _ in range(6)]
    rows = []
    for i in range(docs):
        parts = [rng.choice(passages)[: 2 * rng.randint(5, 70)] for _ in range(rng.randint(1, 3))]
        rows.append((i, rng.choice(["\n", " "]).join(parts)))
    return rows + ODD


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_removed_items_and_limits(spark):
    item = "alpha beta gamma delta"
    rows = [(1, f"Keep this. Alpha, BETA gamma-delta! And this text stays here."), (2, item), (3, None), (4, "clean")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("overlap", F.lit(1))
    items = spark.createDataFrame([("i", item), (None, None), ("empty", "")], "item_id string, text string")
    for block_bytes in (1 << 20, 8):
        out = {r.doc_id: r.text for r in decontamination.remove_items(docs, items, window=4, block_bytes=block_bytes).collect()}
        assert out == {1: "Keep this. ! And this text stays here.", 3: None, 4: "clean"}
    assert decontamination.find_items(docs.limit(0), items.limit(0)).count() == 0


def test_item_automaton_matches_every_window():
    rng = random.Random(4)
    for _ in range(200):
        made = lambda n: " ".join(rng.choices("abc", k=rng.randint(0, n)))
        items, window, text = [(str(i), made(8)) for i in range(4)], rng.randint(1, 5), made(30)
        doc, hit, found = text.split(), set(), set()
        for name, item in items:
            item = item.split()
            size = min(window, len(item))
            for a, b in itertools.product(range(len(item) - size + 1), range(len(doc) - size + 1)):
                if size and item[a : a + size] == doc[b : b + size]:
                    hit |= set(range(b, b + size))
                    found.add(name)
        ((n, n_hit, _, names),) = decontamination.ItemAutomaton(items, window).overlaps([text], [None])
        assert (n, n_hit, names) == (len(doc), len(hit), sorted(found))


def test_items_that_share_an_id_or_have_none_are_all_found(spark):
    rows = [("x", "b c"), ("x", "w v a b c"), (None, "d e"), (None, "u d e f g")]
    docs = spark.createDataFrame([(1, "q a b c q"), (2, "d e f"), (3, "a w v")], DOCS)
    found = decontamination.find_items(docs, spark.createDataFrame(rows, "item_id string, text string"), window=10)
    assert [(r.doc_id, r.overlap.n_hit, r.overlap["items"]) for r in found.orderBy("doc_id").collect()] == [(1, 2, ["x"]), (2, 2, []), (3, 0, [])]


def test_token_counts_equal_the_tokenizer():
    sentencepiece = pytest.importorskip("sentencepiece")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counter, library = token_counts.load_pieces(path), sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(2)
    signs = ["a", "the", " ", "  ", "\n", "é", "漢", "😀", "▁", "</s>", "<0x0A>", "\x00", "ing", "12"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 15))) for _ in range(2000)] + ["ab" * 3000]
    assert [counter.count(t) for t in texts] == [len(library.encode(t)) for t in texts]
    assert counter.count(None) == 0


def test_pair_model_scores(spark):
    docs = spark.createDataFrame(made_up(1), DOCS).withColumn("held", F.col("doc_id") % 10 == 0)
    found = {r.doc_id: r for r in ngram_model.score_texts(docs, "held").collect()}
    tokens = {i: [*(t or "").split(), None] for i, t in made_up(1)}
    training = [t for i, ts in tokens.items() if i % 10 for t in ts]
    n, distinct = len(training), len(set(training))
    for i, ts in tokens.items():
        base = sum(np.log10((training.count(t) + 0.1) / (n + 0.1 * (distinct + 1))) * ts.count(t) for t in set(ts))
        assert found[i].base_score == pytest.approx(base)
        assert (found[i].n_tokens, found[i].train_tokens) == (len(ts), n)
    assert sum(r.score - r.base_score for r in found.values() if r.held_out) > 0
    assert ngram_model.score_texts(docs.limit(0), "held").count() == 0


def pair_scores(rows, training, weights=(1, 4, 16, 64, 256, 1024, 4096, 16384)) -> dict[int, float]:
    """Scores by the pair model's formula, counted text by text."""
    tokens = {i: [*(t or "").split(), None] for i, t in rows}
    known = [[None, *tokens[i]] for i in training]
    single = Counter(w for ts in known for w in ts[1:])
    pair = Counter(p for ts in known for p in itertools.pairwise(ts))
    n, distinct, out = single.total(), len(single), {}
    for i, ts in tokens.items():
        p = {w: (single[w] + 0.1) / (n + 0.1 * (distinct + 1)) for w in ts}
        logs = [sum(math.log10(p[w]) for w in ts)]
        for m in weights:
            logs.append(sum(math.log10((pair[u, w] + m * p[w]) / (single[u] + m)) for u, w in itertools.pairwise([None, *ts])))
        out[i] = max(logs) + math.log10(sum(10 ** (x - max(logs)) for x in logs) / len(logs))
    return out


def test_pair_model_in_rounds_and_on_new_texts(spark, tmp_path):
    rows = made_up(3)
    expected = pair_scores(rows, [i for i, _ in rows if i % 10])
    docs = spark.createDataFrame(rows, DOCS).repartition(9, "doc_id").withColumn("held", F.col("doc_id") % 10 == 0)
    for fan_out, rounds in ((2, 4), (3, 2), (128, 1)):
        at = f"{tmp_path}/model-{fan_out}"
        found = {r.doc_id: r for r in ngram_model.score_texts(docs, "held", save_to=at, fan_out=fan_out).collect()}
        assert spark.read.parquet(f"{at}/words").first().rounds == rounds
        # Stored probabilities are rounded by half a step at most, which adds up over a text's words.
        assert all(abs(r.score - expected[i]) <= 1e-6 + r.n_tokens * ngram_model._STEP / 2 for i, r in found.items())
        assert {i: r.score for i, r in found.items() if i != 904} == pytest.approx({i: x for i, x in expected.items() if i != 904})
        # More parts than the model was built from, and texts that it has not seen.
        again = ngram_model.score_new_texts(docs.drop("held").repartition(20), at).collect()
        assert {r.doc_id: (r.n_known, r.score) for r in again} == {i: (r.n_known, pytest.approx(r.score)) for i, r in found.items()}
        assert all(r.held_out and r.train_tokens == found[900].train_tokens for r in again)
    new = [(1, "a b never-seen c"), (2, None)]
    scored = ngram_model.score_new_texts(spark.createDataFrame(new, DOCS), at).collect()
    wanted = pair_scores([*rows, (-1, new[0][1]), (-2, None)], [i for i, _ in rows if i % 10])
    assert {r.doc_id: r.score for r in scored} == pytest.approx({1: wanted[-1], 2: wanted[-2]})
    assert ngram_model.score_new_texts(docs.limit(0), at).count() == 0
    ngram_model.score_texts(docs.limit(0), "held", save_to=f"{tmp_path}/none")
    assert ngram_model.score_new_texts(docs, f"{tmp_path}/none").where("n_known = 0").count() == len(rows)


def test_coded_values_are_found():
    rng = np.random.default_rng(1)
    for top in (3, 5000, 1 << 62):
        values = np.unique(rng.integers(0, top, 2000).astype(np.uint64))
        asked = np.concatenate([values, rng.integers(0, top + 9, 500).astype(np.uint64)])
        place = {int(v): i for i, v in enumerate(values)}
        assert ngram_model.Monotone(values).find(asked).tolist() == [place.get(int(a), -1) for a in asked]


def test_mixing_keeps_every_row_and_its_share(spark):
    weights = spark.createDataFrame([("a", 5.0), ("b", 3.0), ("c", 1.0), (None, 0.5)], "source string, weight double")
    schedule = mixing.block_schedule(weights, 100).orderBy("slot").collect()
    assert [r.slot for r in schedule] == list(range(100))
    for source in {r.source for r in schedule}:
        done, share = 0, next(r.share for r in schedule if r.source == source)
        for t, row in enumerate(schedule, 1):
            done += row.source == source
            assert abs(done - t * share / 100) < 1
    docs = spark.range(500).selectExpr("id AS doc_id", "if(id % 3 = 0, NULL, if(id % 50 = 1, 'b', 'a')) AS source", "1 AS slot")
    docs = docs.union(docs.limit(3))
    mixed = mixing.mix_sources(docs, weights, block_rows=4).collect()
    assert len(mixed) == 503
    assert len({(r.slot, r.source) for r in mixed}) == len({r.slot for r in mixed})
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_the_schedule_has_a_bounded_number_of_blocks(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "id % 3 AS source")
    mixed = mixing.mix_sources(docs, block_rows=2, max_blocks=30).collect()
    assert len(mixed) == 3000 and len({(r.source, r.block) for r in mixed}) == 30


def test_many_sources_follow_their_exact_weights(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "if(id % 3 = 0, 0, id % 1200) AS source")
    rows = {r["source"]: r["count"] for r in docs.groupBy("source").count().collect()}
    weights = spark.createDataFrame([(s, float(n)) for s, n in rows.items()], "source long, weight double")
    slots: dict[int, list[int]] = {}
    for r in mixing.mix_sources(docs, weights, block_rows=1).collect():
        slots.setdefault(r.source, []).append(r.slot)
    assert sorted(itertools.chain(*slots.values())) == list(range(6000)) and len(slots) > 800
    for source, taken in slots.items():
        for done, slot in enumerate(sorted(taken)):
            share = rows[source] / 6000
            assert abs(done - slot * share) < 1 and abs(done + 1 - (slot + 1) * share) < 1


def test_rule_statistics_and_bounds(spark):
    docs = spark.createDataFrame(made_up(2), DOCS)
    for row in quality_rules.text_statistics(docs).collect():
        text, ws = row.text or "", (row.text or "").split()
        triples = [tuple(ws[i : i + 3]) for i in range(len(ws) - 2)]
        twice = {t for t in triples if triples.count(t) > 1} if len(ws) < 1000 else set(triples)
        covered = {i + k for i, t in enumerate(triples) if t in twice for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(ws), sum(map(len, ws)), len(covered))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
    tail = spark.range(1).select(quality_rules.binomial_tail("1L", "10L", 0.3)).first()[0]
    assert tail == pytest.approx(0.7**10 + 10 * 0.3 * 0.7**9)


def test_repeats_are_exact_with_few_bits_of_the_hash(spark):
    rng = random.Random(9)
    texts = [rng.choices([f"w{i}" for i in range(12)], k=n) for n in (2, 3, 40, 400)]
    rows = quality_rules.with_repeats(spark.createDataFrame([(t,) for t in texts], "_words array<string>"), F.lit(61)).collect()
    for row in rows:
        triples = [tuple(row._words[i : i + 3]) for i in range(len(row._words) - 2)]
        assert row._twins == [i for i, t in enumerate(triples) if triples.count(t) > 1]


def test_cutoffs_need_enough_labels(spark):
    scores = spark.range(4000).selectExpr("'s' AS stratum", "'words' AS rule", "if(id % 1000 = 0, 0.9, 0.1) AS score")
    assert [r.cutoff for r in quality_rules.calibrate(scores).collect()] == [0.1]
    assert quality_rules.calibrate(scores.limit(50)).count() == 0


def test_rules_hold_in_strata_with_few_labels(spark):
    # Made-up texts: every tenth is full of symbols, and the others are labelled good.
    text = "concat_ws(' ', transform(sequence(1, 60), i -> concat('w', id, 'x', i, if(id % 10 = 0, '###', ''))))"
    docs = spark.range(1000).selectExpr("id AS doc_id", f"{text} AS text", "if(id < 600, 'large', if(id < 980, 'middle', 'rare')) AS lang")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 10 != 0 AS int) AS quality")
    kept = {r.doc_id: r.kept for r in quality_rules.apply_rules(docs, labels).collect()}
    assert kept == {i: i % 10 != 0 for i in range(1000)}


def test_shards_fit_their_limit(spark):
    docs = spark.createDataFrame(made_up(3), DOCS).withColumn("shard", F.lit("old"))
    rows = sharding.assign_shards(docs.where("doc_id != 904"), max_bytes=700).collect()
    sizes: dict[str, int] = {}
    for r in rows:
        sizes[r.shard] = sizes.get(r.shard, 0) + len((r.text or "").encode())
    assert len(rows) == 126 and max(sizes.values()) <= 700
    # No name continues another, and only buckets that were too large were split.
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    assert all(sum(v for k, v in sizes.items() if k.startswith(s[:-1])) > 700 for s in sizes)
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_transcripts_give_back_their_turns(spark):
    # Made-up chat turns.
    turns = [(c, t, ("user", "assistant")[t % 2], f"{('Human', 'Bot')[t % 2]}: line {t}\nmore {c}") for c in range(30) for t in range(4)]
    model = chat.train_roles(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    text = "Human: Is it?\nmore\nBot: Yes.\nmore"
    rows = spark.createDataFrame([(1, text), (2, None), (3, " ")], DOCS)
    out = {r.doc_id: r for r in chat.format_chats(rows, model).collect()}
    assert [tuple(t) for t in out[1].turns] == [("user", "Is it?\nmore"), ("assistant", "Yes.\nmore")]
    assert out[1].rendered.startswith("<|user|>\nIs it?\nmore\n<|end|>\n") and out[2].turns == out[3].turns == []
    seen = [chat.signal(line) for line in text.split("\n")]
    weight = lambda p: model.first[p[0]] + model.seen[p[0], seen[0]] + sum(model.step[a, b] + model.seen[b, s] for a, b, s in zip(p, p[1:], seen[1:]))
    assert weight(model.decode(seen)) == pytest.approx(max(weight(p) for p in itertools.product(range(6), repeat=4)))


def test_headers_and_words_of_the_text(spark):
    # Made-up chat turns.
    turns = [(c, t, ("user", "assistant")[t % 2], f"{('### User', '### Assistant')[t % 2]}\nline {t} of {c}") for c in range(20) for t in range(4)]
    model = chat.train_roles(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    assert model.turns("### User\nHow many?\n### Assistant\nSeven.") == [("user", "How many?"), ("assistant", "Seven.")]
    marked = [(c, t, ("user", "assistant")[t % 2], f"{('User', 'AI')[t % 2]}: line {t} of {c}") for c in range(20) for t in range(4)]
    model = chat.train_roles(spark.createDataFrame(marked, "conv_id long, turn int, role string, text string"))
    found = model.turns("User: a?\nAI: Yes.\nUser: b?\nAI: No.\nUser: c?\nAnswer: it depends.")
    assert [role for role, _ in found] == ["user", "assistant"] * 3 and found[-1][1] == "Answer: it depends."


def test_roles_of_unseen_conversations(spark):
    # Made-up chat turns; every fifth has no marker.
    rng, rows, texts = random.Random(11), [], {}
    for c in range(300):
        names = rng.choice([("User: ", "Assistant: "), ("**Q:** ", "**A:** "), ("Human: ", "AI: ")])
        for t in range(rng.randint(2, 8)):
            body = "What about " + " ".join(rng.choices(["this", "that", "it"], k=4)) + "?" if t % 2 == 0 else "It is so. " * rng.randint(3, 20)
            marker = "" if rng.random() < 0.2 else names[t % 2]
            rows.append((c, t, ("user", "assistant")[t % 2], marker + body))
            texts.setdefault(c, []).append(rows[-1][2:])
    model = chat.train_roles(spark.createDataFrame([r for r in rows if r[0] % 5], "conv_id long, turn int, role string, text string"))
    unseen = [turns for c, turns in texts.items() if c % 5 == 0]
    right = [[role for role, _ in model.turns("\n".join(text for _, text in turns))] == [role for role, _ in turns] for turns in unseen]
    assert sum(right) >= 0.9 * len(unseen)


def test_repeated_passages_match_a_direct_search(spark):
    rows = made_up(5)
    for window in (12, 50):
        first: dict[tuple, int] = {}
        for i, text in rows:
            ws = words(text)
            for k in range(len(ws) - window + 1):
                first.setdefault(tuple(ws[k : k + window]), i)
        found, _ = repeated_passages.repeated_passages(spark.createDataFrame(rows, DOCS), window=window)
        found = {r.doc_id: r for r in found.collect()}
        for i, text in rows:
            ws, gone = words(text), set()
            for k in range(len(ws) - window + 1):
                if first[tuple(ws[k : k + window])] < i:
                    gone |= set(range(k, k + window))
            rest = b" ".join(w for k, w in enumerate(ws) if k not in gone)
            assert (found[i].n_removed, found[i].kept_sha256) == (len(gone), hashlib.sha256(rest).hexdigest())


def test_near_duplicates_match_all_pairs(spark):
    rng, rows = random.Random(6), list(ODD)
    for group in range(12):
        text = [f"w{rng.randint(0, 10**6)}" for _ in range(rng.choice([6, 40, 200]))]
        for i in range(8):
            copy = [w if rng.random() > 0.01 else f"W{rng.randint(0, 9)}" for w in text]
            rows.append((group * 10 + i, " ".join(copy)))
    sets = {}
    for i, text in rows:
        ws = (text or "").lower().split()
        sets[i] = {tuple(ws[k : k + 5]) for k in range(max(1, len(ws) - 4))} if ws else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    docs = spark.createDataFrame(rows, DOCS)
    for block_docs in (512, 3):
        found = near_duplicates.near_duplicates(docs, percent=85, block_docs=block_docs).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_templated_pages_are_not_all_compared(spark, monkeypatch):
    # Made-up pages: most words come from a template, and every tenth page has a copy with one other word.
    rng, template, rows = random.Random(12), [f"t{i}" for i in range(300)], []
    for i in range(600):
        own = [f"p{i}x{j}" for j in range(60)]
        rows.append((i, " ".join(template + own)))
        if i % 10 == 0:
            own[rng.randrange(60)] = "other"
            rows.append((10_000 + i, " ".join(template + own)))
    compared, confirm = spark.sparkContext.accumulator(0), near_duplicates._confirm

    def counted(size, percent):
        links = confirm(size, percent)

        def count(table):
            compared.add(len(table) ** 2)
            return links(table)

        count.__annotations__ = links.__annotations__
        return count

    monkeypatch.setattr(near_duplicates, "_confirm", counted)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS), percent=85, block_docs=64).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 10_000 for i, _ in rows}
    assert compared.value < 20 * len(rows)


def test_classifier_on_held_out_texts(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(rng.choices(["some", "plain", "words"], k=60)) + " ###" * (20 * (i % 2))) for i in range(300)] + ODD
    docs = spark.createDataFrame(rows, DOCS).withColumn("score", F.lit("old"))
    labels = docs.where("doc_id < 200").selectExpr("doc_id", "cast(doc_id % 2 = 0 AS int) AS quality")
    scored = quality.score_quality(docs, quality.train_quality(docs, labels)).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    assert all((r.score > 0.5) == (r.doc_id % 2 == 0) for r in scored if 200 <= r.doc_id < 300)
    assert quality.score_quality(docs, quality.train_quality(docs, labels.limit(0))).first().score == 0.5


def test_components_of_chains_and_hubs(spark):
    hub = [(5000 + i, 5000) for i in range(1, 3000)]
    chain = [(i, i + 1) for i in range(0, 40)]
    edges = spark.createDataFrame([*hub, *chain, (100, 100), (None, 3), (7999, 9000)], "a long, b long")
    found = dict(connected_components(edges).collect())
    assert found == {**{i: 0 for i in range(41)}, 100: 100, **{i: 5000 for i in range(5000, 8000)}, 9000: 5000}
    assert connected_components(edges.limit(0)).count() == 0


def test_job_columns_follow_from_their_operators(spark):
    folder = f"{spark.sparkContext.getCheckpointDir()}/job-tables"
    rows = [(i, t, "en", "web", len(t or "")) for i, t in made_up(9)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    passage = next(t for _, t in made_up(9))
    items = [("b", passage), ("a", passage.lower() + " more"), ("c", "not there at all")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    texts, held = dict(made_up(9)), lambda i, parts: zlib.crc32(str(i).encode()) % parts == 0
    found = {r.doc_id: r for r in jobs.benchmark_overlap(spark, folder).collect()}
    assert found[0].items_sha256 == hashlib.sha256(b"a,b").hexdigest() and found[0].n_items == 2
    assert all(r.contaminated == (r.n_hit > 0) and (r.n_items > 0 or r.items_sha256 == hashlib.sha256(b"").hexdigest()) for r in found.values())
    assert all(r.held_out == held(r.doc_id, 10) for r in jobs.text_likelihood(spark, folder).collect())
    for r in jobs.document_quality(spark, folder).collect():
        assert (r.held_out, r.predicted) == (held(r.doc_id, 5), int(r.score >= 0.3))
    for r in jobs.rule_verdicts(spark, folder).collect():
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and not (r.kept and r.base_failed)
    if "TOKENIZER_DIR" in os.environ:
        for r in jobs.document_tokens(spark, folder).collect():
            assert (r.n_bytes, r.over_limit) == (len((texts[r.doc_id] or "").encode()), r.n_tokens > 4096)
