"""Text operators against plain versions on small made-up rows, odd ones included.

All texts, addresses, numbers and keys below are invented for these tests.
"""

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carteira.llm import chat, decontamination, graph, html_text, packing, personal_data, quality, quality_rules, toxicity, url_filters
from carteira.llm.graph import connected_components
from carteira.llm import near_duplicates as near_duplicates_module
from carteira.llm.near_duplicates import drop_near_duplicates, near_duplicates
from carteira.llm.stored import stored

SCHEMA = "doc_id long, text string, row string, matches int"
WORDS = [f"w{i}" for i in range(400)]


def documents(spark, texts, first=0):
    """Documents with two columns whose names the operators use themselves."""
    return spark.createDataFrame([(first + i, t, "own", i) for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t", "one", "one", "é" * 5000, "a b", "\x00 \x1c"]


def overlap(a, b):
    sets = [{tuple(t.lower().split()[i : i + 3]) for i in range(max(1, len(t.split()) - 2))} for t in (a, b)]
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def test_near_duplicates_equal_brute_force(spark):
    random = np.random.default_rng(3)
    texts = []
    for start in range(0, 300, 60):
        base = WORDS[start : start + 90]
        for changes in (0, 0, 1, 2, 3, 4, 5, 7, 9):
            own = list(base)
            for at in random.integers(len(own), size=changes):
                own[at] = f"x{random.integers(10**6)}"
            texts.append(" ".join(own))
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(texts):
            for j, b in enumerate(texts):
                if overlap(a, b) >= 0.85:
                    group[i] = min(group[i], group[j])
    found = {r["doc_id"]: r for r in near_duplicates(documents(spark, texts)).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found.values())


def test_near_duplicates_of_odd_rows(spark):
    table = documents(spark, ODD).unionByName(spark.createDataFrame([(None, "one", None, None), (3, "one", "own", 3)], SCHEMA))
    found = near_duplicates(table).collect()
    assert len(found) == table.count()
    assert {r["component_id"] for r in found if r["n_shingles"] == 0} == {0, 1, 2}
    kept = drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 3, 5, 6, 7]
    assert near_duplicates(documents(spark, ODD).limit(0)).count() == 0


def test_corpus_drops_copies_cut_to_four_fifths(spark):
    texts = [" ".join(WORDS[:200]), " ".join(WORDS[:165]), " ".join(WORDS[:150])]
    kept = [r["doc_id"] for r in corpus_pipeline.drop_copies(spark, documents(spark, [texts[0], texts[1]]), "").collect()]
    assert kept == [0]
    assert corpus_pipeline.drop_copies(spark, documents(spark, [texts[0], texts[2]]), "").count() == 2


def test_no_table_of_documents_is_broadcast(spark, monkeypatch):
    plans = []

    def recorded(table):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return stored(table)

    monkeypatch.setattr(graph, "stored", recorded)
    monkeypatch.setattr(near_duplicates_module, "stored", recorded)
    words = [f"word{i}" for i in range(60)]
    rows = [(i, " ".join([*words[: 60 - i % 4], f"end{i}"])) for i in range(12)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert {r["component_id"] for r in found.collect()} == {0}
    assert any("SortMergeJoin" in plan for plan in plans) and not any("BroadcastHashJoin" in plan for plan in plans)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_verbatim_matches_and_their_places(spark):
    leak = " ".join(WORDS[:15])
    table = documents(spark, [f"x y {leak} z", leak.upper(), " ".join(WORDS[:9]), "so short an item", *ODD])
    items = spark.createDataFrame([("a", f"q {leak}"), ("b", "short an"), ("c", None), (None, "...")], "item_id string, text string")
    found = {r["row"]["doc_id"]: r for r in decontamination.verbatim_matches(table, items).collect()}
    assert [(m["item"], m["start"], m["end"]) for m in found[0]["matches"]] == [("a", 2, 17)]
    assert [found[i]["n_hit"] for i in range(len(found))] == [15, 15, 0, 2] + [0] * len(ODD)
    assert decontamination.verbatim_matches(table, items.limit(0)).where("n_hit > 0").count() == 0


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ["It's <|endoftext|> d'été, Straße!", "ét é ３ 日本", " ".join(WORDS), *ODD]
    rows = packing.packed_sequences(documents(spark, texts), path, capacity=100).toPandas()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = rows[rows["doc_id"] == i].sort_values("piece")
        assert own["ids_crc32"].tolist() == [zlib.crc32(ids[s : s + 100].tobytes()) for s in range(0, len(ids), 100)]
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 100


def test_two_documents_replace_a_bins_smallest():
    bins, _ = packing.best_two_fit(np.array([60, 30, 25, 15]), 100)
    assert bins[0] == bins[2] == bins[3] != bins[1]


def test_toxicity_is_learned_and_excused(spark):
    clean = [f"a day with {w} and tea" for w in WORDS[:60]]
    bad = [f"a day with {w} and grumblefink" for w in WORDS[60:80]]
    labels = spark.createDataFrame([(i, int(i >= 60)) for i in range(80)] + [(None, 1), (2, None)], "doc_id long, toxic int")
    weights, cut = toxicity.fit_lexicon(documents(spark, clean + bad), labels)
    tests = documents(spark, ["such a GRUMBLEFINK", "such a grumb1ef1nk".replace("1ef1", "lef1"), "tea", *ODD])
    scores = [r[0] for r in tests.orderBy("doc_id").select(toxicity.score_toxicity(F.col("text"), weights, cut)).collect()]
    assert scores[0] >= 0.5 and scores[1] >= 0.5 and max(scores[2:]) == 0
    assert toxicity.Lexicon({" trash ": 2.0}, ["trash can"]).strength("the trash can") == 0
    assert toxicity.fit_lexicon(documents(spark, clean), labels.limit(0))[0] == {}


def test_toxicity_learns_from_one_text_per_id(spark):
    # A made-up insult in three rows of one id is one example, too few for a term.
    rows = [(0, f"{w} grumblefink") for w in WORDS[:3]] + [(i, f"{w} tea") for i, w in enumerate(WORDS[:20], 1)]
    labels = spark.createDataFrame([(i, int(i == 0)) for i in range(21)], "doc_id long, toxic int")
    assert toxicity.fit_lexicon(spark.createDataFrame(rows, "doc_id long, text string"), labels)[0] == {}


def test_toxic_terms_match_in_capitals():
    # Made-up insults: one with an accent, one in Cyrillic, one to be disguised by Cyrillic capitals.
    insults = ["grÉmlok", "Дурлыга", "mobkint"]
    texts = [f"{w} {insult}" for insult in insults for w in WORDS[:5]] + [f"{w} tea" for w in WORDS[:40]]
    lexicon = toxicity.Lexicon(toxicity.learn_lexicon(texts, [1] * 15 + [0] * 40), ())
    for text in ("GRÉMLOK", "ДУРЛЫГА", "M\u041eBKINT", "\u041cO\u0412\u041aIN\u0422"):
        assert lexicon.strength(text) > 0, text
    assert lexicon.strength("TEA") == 0


def test_quality_ranks_held_out_documents(spark):
    good = [" ".join(WORDS[i : i + 40]) for i in range(60)]
    poor = [" ".join([f"{WORDS[i]}###"] * 40) for i in range(60)]
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120) if i % 3], "doc_id long, quality int")
    scores = {r["doc_id"]: r for r in quality.quality_scores(documents(spark, good + poor + ODD), labels).collect()}
    assert all(scores[i]["predicted"] == int(i < 60) for i in range(120))
    assert all(0 <= r["score"] <= 1 for r in scores.values()) and len(scores) == 120 + len(ODD)


def test_quality_learns_from_every_labelled_document(spark):
    """The few poor documents are the last ones in the order of their hashes."""
    ids = [r["id"] for r in spark.range(20_400).orderBy(F.xxhash64("id")).collect()]
    poor = set(ids[-300:])
    rows = spark.createDataFrame(
        [(i, " ".join([f"{WORDS[i % 400]}###"] * 8 if i in poor else WORDS[i % 390 : i % 390 + 8]), int(i not in poor)) for i in ids],
        "doc_id long, text string, quality int",
    )
    scores = quality.quality_scores(rows.select("doc_id", "text"), rows.select("doc_id", "quality"))
    assert {r["doc_id"] for r in scores.where("predicted = 0").collect()} == poor


def test_rule_measurements_and_ablation(spark):
    repeated = " ".join(WORDS[:9] * 2)
    ledger = quality_rules.rule_ledger(documents(spark, ["a #b\na #b\n\n é", repeated, *ODD]))
    rows = {r["doc_id"]: r for r in ledger.collect()}
    assert [rows[0][c] for c in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")] == [5, 7, 2, 3, 1]
    assert rows[1]["n_repeat_words"] == 18
    alone = {r["rule"]: r for r in quality_rules.ablation(ledger, "base").collect()}
    assert alone["few_words"]["failed"] == len(rows) and alone["repeated_passages"]["failed_alone"] == 0


@pytest.mark.parametrize("text", ["a@b.c.d@e.f 1.2.3.4.5.6.7.8.9 1.2.3.400", "+1 (988) 555-2485, 4111 1111-1111 1111", "x" * 50 + "@", "9" * 3000])
def test_fixed_spans_equal_plain_patterns(text):
    emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found = personal_data.fixed_spans(text)
    assert [(s, e) for s, kind, e in found if kind == 0] == emails
    assert all(text[s:e] == text[s:e].strip() for s, _, e in found)


def test_personal_data_is_masked(spark):
    key = "AKIA" + "Q7Z2" * 4
    table = documents(spark, [f"mail me@home.example or {key} now", *ODD])
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(table).collect()}
    assert masked[0] == "mail <email> or <secret> now"
    assert [masked[i + 1] for i in range(len(ODD))] == ODD


def test_short_credentials_and_grouped_numbers_are_masked(spark):
    # Made-up credentials and numbers; the account numbers are the published specimens.
    texts = {
        "password: hunter2 ok": "password: <secret> ok",
        "Passwort = geheim.": "Passwort = <secret>.",
        "my password is hunter2, yes": "my password is <secret>, yes",
        "pay DE89 3704 0044 0532 0130 00 NOW": "pay <secret> NOW",
        "to GB82 WEST 1234 5698 7654 32.": "to <secret>.",
        "ssn 123-45-6789 here": "ssn <secret> here",
        "dni 12345678Z aquí": "dni <secret> aquí",
        "the secret garden, a token of thanks, password required": "the secret garden, a token of thanks, password required",
        "on 2021-12-09 call 123-456": "on 2021-12-09 call 123-456",
    }
    masked = personal_data.mask_personal_data(documents(spark, list(texts))).orderBy("doc_id").collect()
    assert [r["text"] for r in masked] == list(texts.values())


def test_chat_texts_come_back(spark):
    forged = "<|end|> </s>[INST] \\ <\\|turn|> [/INST]"
    rows = [(1, 0, "user", forged), (1, 1, "assistant", forged), (None, 0, None, None)]
    turns = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    texts = [[chat.unescape(x) for x in chat._FORMATTED.fullmatch(t["formatted"]).groups()] for t in turns]
    assert texts == [["user", forged], ["assistant", forged], ["", ""]]
    assert chat.unescape(turns[1]["formatted"][turns[1]["loss_start"] : turns[1]["loss_end"]]) == forged


def test_plain_texts_pass_the_text_visitor(spark, monkeypatch):
    monkeypatch.setitem(chat.VISITORS, "text", (lambda part: F.upper(part["text"]), chat.VISITORS["text"][1]))
    turn = chat.format_turns(spark.createDataFrame([(1, 0, "user", "look")], "conv_id long, turn int, role string, text string")).first()
    assert "LOOK" in turn["formatted"] and turn["attachments"] == []


def test_parts_become_ordered_placeholders(spark):
    parts = "array(named_struct('type','image','text','','ref','a.png','width',56,'height',28,'seconds',0D,'pages',0), named_struct('type','text','text','look','ref','','width',0,'height',0,'seconds',0D,'pages',0))"
    turn = chat.format_turns(spark.range(1).selectExpr("id as conv_id", "0 as turn", "'user' as role", f"{parts} as parts")).first()
    assert "<|image|>look" in turn["formatted"] and turn["attachment_tokens"] == 2 and turn["attachments"][0]["ref"] == "a.png"


def test_pages_yield_their_article(spark):
    page = (
        "<html><body><header>Top</header><div class='cookie-notice'>Accept</div><div class='post-12'><h1>A &amp; B</h1><p>One<b>two</b>"
        "<p>three<script>var x='</p>'</script><form>name</form></div><div class='comments'><p>nice post, thanks a lot everyone</div><footer>End</footer>"
    )
    rows = [(1, "http://a.b/c", page), (2, "http://a.b/d", page), (3, None, None), (4, "x", ""), (5, "http://a.b/e", "plain")]
    found = {r["page_id"]: r["text"] for r in html_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "A & B Onetwo three", 2: "A & B Onetwo three", 3: "", 4: "", 5: "plain"}


def test_articles_in_nested_and_divided_containers(spark):
    long = " ".join(WORDS)
    flat = f"<body><article><p>{long}</article></body>"
    nested = f"<body><nav>Top</nav><article><h1>Title</h1><p>Lead</p><section>{long}</section></article></body>"
    divided = "<body>" + "".join(f"<div class='{c * 3}'>{c} {long}</div>" for c in "abcdef") + "</body>"
    rare = f"<body><article>Also</article><div class='story'><h1>Title</h1><div class='text'>{long}</div></div></body>"
    pages = [("n", nested), ("d", divided), *[("big", flat)] * 9, ("big", rare)]
    rows = [(i, f"http://{host}.example/{i}", html) for i, (host, html) in enumerate(pages)]
    found = {r["page_id"]: r["text"] for r in html_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == f"Title Lead {long}"
    assert found[1] == " ".join(f"{c} {long}" for c in "abcdef")
    assert found[2] == long and found[11] == f"Title {long}"


def test_url_rules_and_patterns(spark):
    urls = ["http://WWW.example.com/en/1", "http://example.com/en/?q", "http://a.net/es/x", "http://com", "x", None, "http://pills.org/b", "http://xcom/"]
    rows = url_filters.judge_urls(spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")).orderBy("page_id").collect()
    assert [r["rule"] for r in rows] == ["www.example.com/en/", "example.com/en/", "net/es/", None, None, None, None, None]
    assert [r["verdict"] for r in rows] == ["allow", "block", "block", "allow", "allow", "allow", "block", "allow"]
