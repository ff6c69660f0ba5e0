"""URL rules, personal data and toxicity, on rows made up for the tests."""

import hashlib
import random
import re
import zlib

from pyspark.sql import functions as F

from pricelens.llm import personal_data, queries, toxicity
from pricelens.llm.url_rules import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("a.net", "/e", "block"), ("b.net", "", "block")]


def judged(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=(None, None, "allow"))
    return host, path, best[0] and best[0] + best[1], best[2]


def test_url_rules_match_brute_force(spark):
    rng = random.Random(5)
    hosts = ["example.com", "WWW.Example.com", "x.www.example.com", "badexample.com", "a.net", "b.net", "c.a.net", "net", "com", "", "É.com", "a.com:80"]
    paths = ["", "/", "/en", "/en/", "/en/1/2", "/es/x?y=://", "/e#a/", "?q=/en/", "//en/", "/es//", "/EN/", "/" * 50]
    urls = [None, "", "no scheme", "://", "http://"] + [f"{rng.choice(['http', ''])}://{h}{p}" for h in hosts for p in paths]
    pages = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(urls)] + [(1, "", "clash")], "page_id long, url string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = sorted(((r.page_id, r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()), key=repr)
    assert got == sorted([(k, *judged(u)) for k, u in enumerate(urls)] + [(1, *judged(""))], key=repr)
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


def accepted(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == 1:
        return all(int(part) <= 255 for part in match.split("."))
    if kind == 2:
        total = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == 0 or 9 <= len(digits) <= 15


def test_personal_data_matches_the_plain_patterns():
    rng = random.Random(1)
    pieces = ["a@b.c", "@", ".", "+", "1", "25", "255.1.0.3", "4111 1111 1111 1111", "+1 (555) 010-9999", " ", "-", "x", "é", "00", "\n", "c@d-e.f.g", "%"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))
        want = sorted((m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if accepted(k, m[0]))
        assert personal_data.find_personal_data(text) == want, text


def test_long_runs_take_little_time():
    assert personal_data.find_personal_data("0" * 5000 + "1.1.1.1")[0][1] == 1
    for text in ("1" * 200_000, "a." * 100_000, "1." * 100_000, "@" * 100_000, "+1(" * 50_000):
        personal_data.find_personal_data(text)


def test_values_are_counted_by_their_kind(spark, tmp_path):
    # Addresses and numbers made up for the test.
    texts = ["4111 1111 1111 1111", "a@b.example c@d.example e@f.example 10.0.0.1", "+1 (555) 010-9999 x 1.2.3.4 x 5.6.7.8", "none", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.personal_data_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in rows] == [(0, 0, 1, 0), (3, 1, 0, 0), (0, 2, 0, 1), (0, 0, 0, 0), (0, 0, 0, 0)]
    for row in rows:
        found = [(m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, texts[row.doc_id] or "") if accepted(k, m[0])]
        joined = ",".join(f"{personal_data.KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(found))
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()


def test_a_word_seen_only_beside_an_address_is_a_term(spark):
    rng = random.Random(2)
    plain = [" ".join(rng.choice("abcdefgh") * 3 for _ in range(60)) for _ in range(60)]
    rows = [f"{text} zanzibar jo@mail.example {text[::-1]}" for text in plain[:6]] + plain + [None, ""]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = personal_data.find_spans(docs).join(docs, "doc_id").withColumn("clean", personal_data.remove_spans(F.col("text"), F.col("spans"))).collect()
    assert len(found) == len(rows)
    for row in found:
        terms = {row.text[s.start : s.end] for s in row.spans if s.kind == 4}
        assert terms == ({"zanzibar"} if row.doc_id < 6 else set())
        assert "zanzibar" not in row.clean and "@" not in row.clean
    assert personal_data.find_spans(docs.limit(0)).count() == 0


def test_a_term_is_found_in_documents_without_the_address(spark):
    rng = random.Random(3)
    plain = [" ".join(rng.choice("abcdefgh") * 3 for _ in range(60)) for _ in range(60)]
    rows = [f"{text} zanzibar jo@mail.example {text[::-1]}" for text in plain[:12]] + [f"Zanzibar {plain[12]} zanzibar"] + plain
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {row.doc_id: row.spans for row in personal_data.find_spans(docs).collect()}
    end = len(rows[12])
    assert [tuple(span) for span in found[12]] == [(0, 4, 8), (end - 8, 4, end)]
    assert all(len(found[k]) == (2 if k < 12 else 0) for k in found if k != 12)


def test_a_term_may_stand_far_from_the_address(spark):
    rng = random.Random(4)
    plain = [" ".join(rng.choice("abcdefgh") * 3 for _ in range(60)) for _ in range(60)]
    rows = [f"zanzibar {text} jo@mail.example" for text in plain[:5]] + [f"copied {plain[5]} al@mail.example"] * 5 + plain
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    for row in personal_data.find_spans(docs).collect():
        assert [tuple(span) for span in row.spans if span.kind == 4] == ([(0, 4, 8)] if row.doc_id < 5 else [])


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    rows = queries.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in rows)
    assert sum(row.predicted == row.toxic for row in rows) / len(rows) > 0.95


def test_gaps_and_inserted_letters_stay_alike():
    marks = toxicity.Landmarks(("idiot", "worthless"))
    alike = marks.similarity(["idiot", "id-i*ot", "idixot", "harmless", "table", "", "x" * 500 + "idiot"])
    assert alike[0, 0] > 0.99 and alike[1, 0] > 0.99 and alike[2, 0] > 0.6
    assert not alike[4].any() and not alike[5].any()


def test_blanks_between_letters_do_not_hide_an_insult():
    # Sentences made up for the test.
    clean = [f"the {noun} is on the {place} today" for noun in ("book", "lamp", "letter", "plant") for place in ("table", "shelf", "floor")]
    model = toxicity.learn(clean + [f"{text} idiot" for text in clean], [0] * len(clean) + [1] * len(clean))
    scores = toxicity.scorer(model).scores(["he is an i d i o t to me", "what id io t.", "you I D I O T!", "it is up to me to go on", "a b c d e"])
    assert (scores[:3] > 0.5).all() and (scores[3:] < 0.5).all()


def test_one_class_gives_one_score():
    for texts, toxic in (([], []), (["a"], [0]), (["a", ""], [1, 1])):
        scores = toxicity.scorer(toxicity.learn(texts, toxic)).scores(["", "some text"])
        assert scores[0] == scores[1] and 0 < scores[0] < 1
