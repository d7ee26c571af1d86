"""The training-data operators on small rows made up for the tests, against brute force, round trips or known answers."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import time

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from pista.llm import fingerprints, language, main_text, mixing, neighbours, ngram_join, personal_data, pieces, toxicity, warc

DOCS = "doc_id long, text string, lang string, source string, size string"


def _docs(spark, texts):
    """Documents with nulls, and a column whose name an operator also uses."""
    return spark.createDataFrame([(i, t, "en", None if i % 3 else "web", "x") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def model_bytes():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], pieces.VOCABULARY), "rb") as f:
        return f.read()


ODD_TEXTS = ["", " ", "  two  spaces ", "line\n\nbreak\tand tab", "日本語 🎉 text", "x" * 5000, "a▁b", "\0zero"]


def test_pieces_round_trip_and_match_the_library(model_bytes):
    plain, varied = pieces.Pieces(model_bytes, 0.0), pieces.Pieces(model_bytes, 0.5, seed=3)
    library = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
    for text in [*ODD_TEXTS, "Merging neighbouring symbols, best first."]:
        if "▁" not in text:
            assert plain.encode(text).tolist() == library.encode(text)
        for turn in range(2):
            assert varied.decode(varied.encode(text, turn).tolist()) == text
    word = "▁neighbouring"
    assert varied.segment(word) == pieces.Pieces(model_bytes, 0.5, seed=3).segment(word)
    assert len({tuple(pieces.Pieces(model_bytes, 0.5, seed=s).segment(word)) for s in range(8)}) > 2


def test_bulk_merging_against_one_word_at_a_time(model_bytes):
    varied = pieces.Pieces(model_bytes, 0.3, seed=5)
    letters = random.Random(2)
    words = ["▁" + "".join(letters.choices("aeinrst日é🎉", k=letters.randint(0, 20))) for _ in range(500)]

    def merged(word, variant):
        symbols, skipped = list(word), set()
        while True:
            ranks = [varied.ranks.get(a + b, pieces.NEVER) for a, b in zip(symbols, symbols[1:])]
            open_pairs = [(r, i) for i, r in enumerate(ranks) if r != pieces.NEVER and id(symbols[i]) not in skipped]
            if not open_pairs:
                return [k for s in symbols for k in varied._spelled(str(s))]
            best, i = min(open_pairs)
            draw = varied._key(word, variant) + i * 104729 + len(symbols) * 1299709 + best * 7919
            if varied.draws[draw & 0xFFFF] < varied.dropout:
                symbols[i] = Symbol(symbols[i])
                skipped.add(id(symbols[i]))
                kept.append(symbols[i])
            else:
                symbols[i:i + 2] = [Symbol(symbols[i] + symbols[i + 1])]
                if i:
                    symbols[i - 1] = Symbol(symbols[i - 1])
                kept.extend(symbols)

    class Symbol(str):
        """A string with an identity of its own, so that a skipped pair is known until a neighbour changes."""

    kept: list = []
    for variant in range(3):
        assert [np.frombuffer(b, np.int32).tolist() for b in varied._segment(words, [variant] * len(words))] == [merged(w, variant) for w in words]


def test_documents_encode_and_decode(spark):
    encoded = pieces.encode_documents(_docs(spark, [None, *ODD_TEXTS]))
    rows = {r.doc_id: r for r in encoded.collect()}
    assert rows[0].n_tokens == 0 and all(r.lossless for r in rows.values())
    back = {r.doc_id: r.text for r in pieces.decode_documents(encoded).collect()}
    assert [back[i + 1] for i in range(len(ODD_TEXTS))] == ODD_TEXTS
    assert pieces.encode_documents(_docs(spark, ["a"]).limit(0)).count() == 0


def test_occurrences_and_copies_of_a_word_vary_on_their_own(spark, model_bytes):
    ids = pieces.Pieces(model_bytes, 0.3).encode(" ".join(["international"] * 200))
    text = pieces.Pieces(model_bytes)
    words, word = set(), ()
    for i in ids.tolist():
        if text.texts[i].startswith(b" "):
            words.add(word)
            word = ()
        word += (i,)
    assert len(words) > 5
    docs = _docs(spark, ["international understanding of neighbouring countries " * 20]).withColumn("copy", F.explode(F.array(*map(F.lit, range(3)))))
    rows = pieces.encode_documents(docs, copy="copy").collect()
    assert pieces.encode_documents(docs.withColumn("copy", F.lit("text"))).count() == 3
    assert len({tuple(r.token_ids) for r in rows}) == 3 and all(r.lossless for r in rows)
    mixed = mixing.mix(_docs(spark, ["a b c"] * 50), numbered=True)
    assert mixed.groupBy("doc_id", "copy").count().filter("count > 1").count() == 0


def test_toxicity_learns_from_labels(spark):
    rng = random.Random(1)
    words = [f"{a}{b}word" for a in "bdfgklm" for b in "aeiou"]
    texts = [" ".join(rng.choices(words, k=60) + (["grobian"] * 4 if i % 4 == 0 else [])) for i in range(200)]
    docs = _docs(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    rows = toxicity.score_documents(docs, labels).collect()
    assert all(r.predicted == int(r.doc_id < 200 and r.doc_id % 4 == 0) and 0 <= r.score <= 1 for r in rows) and len(rows) == 202
    assert toxicity.keep_civil(docs, labels).count() == 152
    assert {r.score for r in toxicity.score_documents(docs, labels.limit(0)).collect()} == {0.0}


def _toxicity_of(spark, toxic_part, ordinary_part, filler):
    """Right predictions among texts made up of filler words and a class's own part."""
    rng = random.Random(2)
    texts = [" ".join(rng.choices(filler, k=40) + [toxic_part if i % 4 == 0 else ordinary_part] * 2 + rng.choices(filler, k=5))
             for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    rows = toxicity.score_documents(_docs(spark, texts), labels).collect()
    return sum(r.predicted == int(r.doc_id % 4 == 0) for r in rows) / len(rows)


def test_toxicity_reads_whole_words_phrases_and_unspaced_scripts(spark):
    filler = [f"{a}{b}word" for a in "bdfgklm" for b in "aeiou"]
    assert _toxicity_of(spark, "mothgrobian", "mother", filler) == 1
    assert _toxicity_of(spark, "green goblin now", "goblin green now", filler) == 1
    han = [chr(0x4E00 + i) for i in range(60)]
    assert len(toxicity.word_hashes("日本語 Text")) == 4
    assert _toxicity_of(spark, "".join(han[:10]) + "龍龜", "".join(han[:12]), ["".join(han[i:i + 8]) for i in range(50)]) == 1


def test_toxicity_finds_a_word_in_plain_text(spark):
    assert _toxicity_of(spark, "grobian", "flower", [f"{a}{b}word" for a in "bdfgklm" for b in "aeiou"]) == 1


def test_surroundings_and_differences_against_brute_force(spark):
    rng = random.Random(7)
    texts = [(" ".join(rng.choices("abcdefgh", [9, 7, 5, 3, 2, 2, 1, 1 + 5 * (i % 3 == 0)], k=rng.randint(0, 12))), int(i % 3 == 0)) for i in range(60)]
    texts += [texts[3]] * 5 + [(None, 1), ("", 0)]
    around: dict = {(k, c): {} for k in (1, 2) for c in (0, 1)}
    for text, toxic in texts:
        words = ["<", *(text or "").split(), ">"]
        for size in (1, 2):
            # Words come first in the hashes, then pairs.
            hashes = toxicity.expressions(text)[1].tolist()[0 if size == 1 else len(words) - 2:]
            least: dict = {}
            for at, of_words in zip(range(1, len(words) - size), hashes):
                key = tuple(words[at:at + size])
                least[key] = min(least.get(key, (1 << 64, None)), (of_words, (words[at - 1], words[at + size])))
            for key, (_, between) in least.items():
                around[size, toxic].setdefault(key, set()).add(between)
    hashed = {}
    for size in (1, 2):
        for key in around[size, 0].keys() | around[size, 1].keys():
            words = toxicity.word_hashes(" ".join(key))
            count = [len(around[size, c].get(key, ())) for c in (1, 0)]
            hashed[int((words if size == 1 else toxicity.pair_hashes(words)).view("int64")[0])] = (key, *count)
    counts = toxicity.count_surroundings(spark.createDataFrame(texts, "text string, toxic int"))
    assert {r.key: (r.last != 0, r.t, r.o) for r in counts.collect()} == {k: (len(v[0]) == 2, *v[1:]) for k, v in hashed.items()}

    model = toxicity.learn_model(counts)
    learned = dict(zip(model.keys.tolist(), model.ratios[:, 0]))
    likelier, unknown, known = {}, 0, set()
    for size in (1, 2):
        level = {k: v for k, v in hashed.items() if len(v[0]) == size}
        total = [sum(v[c] for v in level.values()) for c in (1, 2)]
        freed = [sum(min(v[c], toxicity.DISCOUNT) for v in level.values()) / total[c - 1] for c in (1, 2)]
        unknown += math.log(freed[0] / freed[1])
        for key, (expression, *n) in level.items():
            if max(n) > toxicity.DISCOUNT:
                shared = sum(n[c] / total[c] for c in (0, 1)) / 2
                lower = likelier[expression[1:]] if size == 2 else (1, 1)
                toxic, ordinary = likelier[expression] = [
                    max(n[c] - toxicity.DISCOUNT, 0) / total[c] / shared + freed[c] * lower[c] for c in (0, 1)]
                known.add(key)
                assert learned[key] == pytest.approx(math.log(toxic / ordinary) - unknown, abs=1e-9)
    assert learned.keys() == known


def test_toxicity_learns_from_every_label(spark):
    """Made-up texts: a word that only 3 of 60,000 labelled documents hold is learned, too."""
    rare = [5, 1005, 2009]
    docs = spark.range(60_000).selectExpr(
        "id as doc_id", "translate(cast((id >> 1) % 1000 as string), '0123456789', 'abcdefghij') as a",
        "translate(cast((id >> 1) % 997 as string), '0123456789', 'klmnopqrst') as b",
        f"case when id in ({', '.join(map(str, rare))}) then 'mumpitz' when id % 2 = 1 then 'grobian' else 'flower' end as c")
    docs = docs.selectExpr("doc_id", "concat_ws(' ', a, c, b) as text")
    labels = spark.range(60_000).selectExpr("id as doc_id", "cast(id % 2 as int) as toxic")
    scores = {r.doc_id: r for r in toxicity.score_documents(docs, labels).collect()}
    assert not any(scores[i].held_out for i in rare)
    assert min(scores[i].score for i in rare) > max(r.score for i, r in scores.items() if i % 2 == 0)


def test_toxicity_of_repeated_rows(spark):
    """Made-up texts: a row that stands there three times scores as it does once."""
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices("abcdefghijklmnop", k=30) + ["grobian"] * (i % 3 == 0) + rng.choices("abcdefgh", k=3))) for i in range(90)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90) for _ in range(1 + i % 2)], "doc_id long, toxic int")
    scores: dict = {}
    for r in toxicity.score_documents(spark.createDataFrame(rows + [rows[5]] * 2 + [rows[6]] * 2, "doc_id long, text string"), labels).collect():
        scores.setdefault(r.doc_id, []).append((r.score, r.predicted))
    assert len(scores[5]) == len(scores[6]) == 3 and all(len(set(s)) == 1 for s in scores.values())
    assert all(s[0][1] == int(i % 3 == 0) for i, s in scores.items())


def test_neighbours_against_brute_force(spark):
    x = np.random.default_rng(5).normal(size=(400, 16))
    x[10:30] = x[10]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (950, [0.0] * 16), (1000, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got: dict = {}
    for r in neighbours.nearest_vectors(vectors, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    units = x / np.linalg.norm(x, axis=1)[:, None]
    hits = 0
    for q, found in got.items():
        scores = np.round(units @ units[q], 12)
        scores[q] = -9
        hits += len(set(np.lexsort((np.arange(400), -scores))[:5]) & set(found))
    assert sorted(got) == list(range(0, 400, 10)) and hits >= 0.9 * 200
    assert got[10] == [11, 12, 13, 14, 15]
    few = neighbours.nearest_vectors(vectors.filter("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3]


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "s%d" % (i % 3) if i % 10 else None) for i in range(3000)] + [(3000, None, "s0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("rate", F.lit("x"))
    report = mixing.mixture_report(docs).collect()
    per: dict = {}
    for r in report:
        per.setdefault((r.source_size, r.target), []).append(r.taken)
        assert r.taken <= 3 * r.size
    assert len(report) == 3001 and len(per) == 4
    assert sum(t for _, t in per) == pytest.approx(sum(r.size for r in report))
    assert all(abs(sum(taken) / target - 1) < 0.02 for (_, target), taken in per.items())
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(r.taken for r in report)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_main_text_of_an_invented_page():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a></header><nav><li>One<li>Two</nav>
    <div id="cookie-notice"><p>We use cookies to make this site better for you and others.</p></div>
    <div class="content"><h1>A title</h1><p>A first paragraph &amp; some more words,<br>long enough to matter here.<p>Short.</p>
    <aside>Read also</aside><p>The last paragraph of the story ends here.</p></div><section class="comments"><p>What a great story, thank you!</p></section>
    <script>var t = "</p>";</script><footer>&copy; Us</footer>"""
    assert main_text.main_text(page).split("\n") == [
        "A title", "A first paragraph & some more words, long enough to matter here.", "Short.", "The last paragraph of the story ends here."]
    assert main_text.main_text(None) == main_text.main_text("") == "" and main_text.main_text("<p" * 5000) == ""



def test_main_text_survives_open_tags_and_wrapper_names():
    story = "The river rose by two metres overnight, and the old bridge was closed to all traffic. " * 3
    article = f"<article><p>{story}</p></article>"
    for before in ("<datalist><option value=x></datalist>", "<svg/>", "<div><button>Go</div>", "<div><object data=x></div>", "<button>"):
        page = f"<body>{before}{article}<select><option>One</option></select><svg></svg><button>Send</button></body>"
        assert main_text.main_text(page) == story.strip(), before
    for wrapper in ("<body class='has-sidebar'>", "<body><div class='has-sidebar'>"):
        assert main_text.main_text(wrapper + article + "<div class='sidebar'><p>More of our stories for you.</p></div>") == story.strip()
    assert main_text.main_text(f"<body><div><button><div>Go</div> now</button></div>{article}") == story.strip()


def test_main_text_keeps_paragraphs_whole():
    story = "The river rose by two metres overnight, and the old bridge was closed to all traffic. " * 3
    for inside in ("<script>x()</script>", "<svg><path/></svg>", "<style>p{}</style>", "<button>Go</button>"):
        assert main_text.main_text(f"<article><p>{story}Hello {inside} world.</p></article>") == f"{story}Hello world.", inside
    formula = "<math><mi>x</mi><mo>=</mo><mn>2</mn></math>"
    assert main_text.main_text(f"<article><p>{story}Let {formula} hold.</p></article>") == f"{story}Let x=2 hold."


def test_main_text_of_pages_without_an_article_element():
    story = "The river rose by two metres overnight, and the old bridge was closed to all traffic. " * 3
    for name in ("class='legal-news'", "id='social-policy'", "class='search-and-rescue'"):
        assert main_text.main_text(f"<div {name}><p>{story}</p></div>") == story.strip(), name
    for name in ("class='social-links'", "class='legal'", "id='related-posts'", "class='share'"):
        assert main_text.main_text(f"<div><p>{story}</p></div><div {name}><p>{story}</p></div>") == story.strip(), name
    for anchor in ("<a name=top>", "<div><a href=/>Home</div>"):
        assert story.strip() in main_text.main_text(f"{anchor}<div><p>{story}</p></div>"), anchor


def test_main_text_reads_many_open_elements_in_proportion():
    story = "The river rose by two metres overnight, and the old bridge was closed to all traffic. " * 3
    began = time.perf_counter()
    for tag in ("<iframe>", "<svg>", "<button>", "<div><object>"):
        assert main_text.main_text(f"{tag * 20_000}<article><p>{story}</p></article>") == story.strip(), tag
    assert time.perf_counter() - began < 20


def test_minimum_cut_against_all_cuts():
    rng = random.Random(2)
    for _ in range(60):
        n = rng.randint(2, 7)
        gains = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def cost(kept):
            return sum(max(g, 0) if not k else max(-g, 0) for g, k in zip(gains, kept)) + sum(w for a, b, w in edges if kept[a] != kept[b])

        assert cost(main_text.minimum_cut(gains, edges)) == pytest.approx(min(map(cost, itertools.product([False, True], repeat=n))))


def test_language_of_held_out_texts(spark):
    rng = random.Random(3)
    words = {"en": ["the", "thing", "with", "house"], "fr": ["les", "maison", "avec", "chose"]}
    rows = [(i, " ".join(rng.choices(words[l], k=8)), l) for i in range(200) for l in [("en", "fr")[i % 2]]]
    docs = spark.createDataFrame([*rows, (500, None, "en"), (501, "12 34!", None), (502, "the house " * 80_000, None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(docs).collect()}
    assert all(got[i] == l for i, _, l in rows)
    assert (got[500], got[501], got[502]) == ("und", "und", "en")
    assert {r.lang_pred for r in language.identify_languages(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}


def test_fingerprints_estimate_likeness(spark):
    words = [f"w{i}" for i in range(4000)]
    rows = [(" ".join(words[:3000]), " ".join(words[1000:])), ("one two", "one two"), ("", None), ("a b c d e f", "g h i j k l")]
    sketched = spark.createDataFrame(rows, "a string, b string").select(*(fingerprints.text_words(F.col(c)).alias(c) for c in "ab")).select(
        *(fingerprints.sketch(F.col(c)).alias(c) for c in "ab"))
    got = sketched.select(fingerprints.likeness(F.col("a"), F.col("b")).alias("l"), fingerprints.containment(F.col("a"), F.col("b")).alias("c")).collect()
    assert got[0].l == pytest.approx(0.5, abs=0.08) and got[0].c == pytest.approx(2 / 3, abs=0.08)
    assert [r.l for r in got[1:]] == [1.0, 1.0, 0.0]


def _shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_ngram_join_against_all_pairs(spark):
    rng = random.Random(4)
    base = [[rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(rng.randint(1, 60))] for _ in range(30)]
    texts = []
    for words in base:
        for _ in range(5):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "new%d" % rng.randint(0, 9)
            texts.append(" ".join(copy))
    texts += [None, "", " \t", "Same Words", "same\nwords", "é É"]
    sets = [_shingles(t) for t in texts]
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    docs = _docs(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in range(len(texts))}
    assert ngram_join.keep_first(docs).count() == len(set(root))


def test_large_groups_are_compared_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 400)
    text = [f"w{i}" for i in range(60)]
    docs = _docs(spark, [" ".join([*text[:k], "changed%d" % k, *text[k + 1:]]) for k in range(40)])
    assert {r.component_id for r in ngram_join.similar_documents(docs).collect()} == {0}


def test_personal_data_spans():
    # Addresses and numbers made up for the test.
    text = "mail a.b@c.example.org or +1 (555) 010-9999, card 4111 1111 1111 1111, not 4111 1111 1111 1112, host 10.0.0.255 not 10.0.0.256"
    kinds = [(k, text[a:b]) for a, b, k, _ in personal_data.find_spans(text)]
    assert kinds == [("email", "a.b@c.example.org"), ("phone", "+1 (555) 010-9999"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.255")]
    assert personal_data.find_spans("IBAN GB82 WEST 1234 5698 7654 32.")[-1][2] == "iban"
    assert personal_data.mask("to x@y.zz now") == "to <EMAIL> now"
    assert personal_data.find_spans("1" * 200_000 + "a" * 200_000 + "@" * 1000) == []


def test_numbers_end_before_what_follows_them():
    # Well-known sample numbers, not those of real accounts.
    assert personal_data.mask("DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX") == "<IBAN> BIC COBADEFFXXX"
    text = "4111 1111 1111 1111 12/26"
    assert personal_data.mask(text) == "<CARD> 12/26"
    assert [s[:3] for s in personal_data.find_spans(text)] == [(0, 19, "inner_card")]


def test_archives_round_trip(spark, tmp_path):
    payloads = ["", "plain", "has\r\n\r\nWARC/1.1\r\nWARC-Type: x\r\n\r\ninside é", None]
    rows = spark.createDataFrame(list(enumerate(payloads)), "i long, body string").withColumn("body", F.coalesce("body", F.lit("")))
    name = F.concat(F.lit("<urn:t:"), F.col("i"), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Length: 0\r\n\r\n"), "body")
    texts = rows.select(F.explode(F.array(
        warc.record("response", name, {"WARC-Target-URI": F.lit("http://a.example/\nx")}, http),
        warc.record("metadata", F.concat(F.lit("<urn:m:"), F.col("i"), F.lit(">")), {"WARC-Concurrent-To": name}, F.lit("k: v")))))
    warc.write_archives(texts, f"{tmp_path}/w")
    captures = warc.assemble_captures(warc.read_records(spark, f"{tmp_path}/w")).collect()
    assert sorted(bytes(c.response.payload).decode() for c in captures) == sorted(p or "" for p in payloads)
    assert all(c.request is None and bytes(c.metadata.payload) == b"k: v" for c in captures)


def test_words_merge_side_by_side_as_they_do_alone(model_bytes):
    vocabulary = pieces.Pieces(model_bytes, 0.0)
    words = [pieces.MARK + w for w in ("the", "Überraschung", "naïve-ish", "пример", "ab日本cd", "12:30", "a\0b", "x", "ελληνικά", "mixedпримерword")]
    alone = [[i for s in vocabulary._merge_long(list(w), 0) for i in vocabulary._spelled(s)] for w in words]
    assert [np.frombuffer(ids, np.int32).tolist() for ids in vocabulary._segment(words, [0] * len(words))] == alone
