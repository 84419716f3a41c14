"""Text operators against plain Python versions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from graphlens.llm import bpe, chat_format, personal_data, quality_classifier, quality_rules, secrets, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, score string, kept string"
ODD = [None, "", " \n\t", "x", "a b c " * 40, "A1! " * 3000, "é\u0085ü  ß\n\nß", "the of and to " * 30, "# * $ %" * 20]


def _docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, None, "extra", "extra") for i, t in enumerate([*texts, *texts])]
    return spark.createDataFrame(rows, SCHEMA)


def _listing(patterns, text):
    found = []
    for order, (kind, (pattern, good)) in enumerate(patterns.items()):
        found += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text) if good(m)]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0


def test_personal_data(spark):
    n_digits = lambda m: len(re.sub("[^0-9]", "", m[0]))
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= n_digits(m) <= 19 and _luhn(re.sub("[^0-9]", "", m[0]))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= n_digits(m) <= 15),
    }
    texts = ODD + [
        "a@b.c_foo@c.org x@y a.b@c-d.e.f.", "1.2.3.4.5.6.7.8 256.1.1.1 0.0.0.000255 1.2.3", "é a@b.co " * 50,
        "4111 1111-1111 1111 4111  1111 4111-1111-1111-1112 5", "+1 (017) 555-7713) +1+22 333 444 555 +1 2", "a" * 99_999,
    ]
    docs = _docs(spark, texts)
    rows = {r.doc_id: r for r in personal_data.personal_data_report(docs).collect()}
    assert len(rows) == 2 * len(texts)
    for i, text in enumerate(texts * 2):
        expected = _listing(patterns, text or "")
        assert rows[i].base_sha256 == _sha(expected), text
        assert set(expected.split(",")) - {""} <= set(rows[i].spans.split(","))
    assert personal_data.personal_data_report(docs.limit(0)).count() == 0


def test_secrets(spark):
    patterns = {
        "assign": (r"(?ai:(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+))", lambda m: len(m[2]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    key = "AKIA" + "Q7" * 8
    texts = ODD + [f'é token = "{"0a1b" * 10}" password:"token" = "abcdefg"', f"{key} AKIA12 API_KEY=abc", "ab12" * 9]
    rows = {r.doc_id: r for r in secrets.secret_report(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts * 2):
        assert rows[i].base_sha256 == _sha(_listing(patterns, text or "")), text


def test_weak_parts_need_company():
    value = "Zx9Kq2Lm4Pw7Rt5Yv8Bn1Cs3"
    kinds = lambda text: [s[2] for s in sorted(secrets.linked_spans(text, secrets.sure_spans(text)))]
    assert kinds(f"login: carol, then {value}") == ["identifier", "secret"]
    assert kinds(f"db://host.example:99 takes {value}") == ["endpoint", "secret"]
    assert kinds(value) == kinds("login: carol") == kinds("login: carol" + " " * 400 + value) == []
    assert secrets.blank_out(f"login: carol, then {value}.") == "login: [SECRET], then [SECRET]."


def test_quality_rules(spark):
    texts = ODD + ["one two three\none two three\n \n" * 9, " ".join(f"w{i % 70}" for i in range(150)), "the man and a dog of it\n" * 3]
    rows = {r.doc_id: r for r in quality_rules.quality_report(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts * 2):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        twice = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 500 else set(range(len(words)))
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(twice))
        assert tuple(rows[i])[1:6] == counts, text
        assert rows[i].base_failed == (len(words) < 50 or 100 * len(twice) > 50 * len(words))
        assert not (rows[i].kept and rows[i].base_failed)
    kept = quality_rules.keep_good(_docs(spark, texts))
    assert kept.columns == SCHEMA.replace(",", "").split()[::2]
    assert quality_rules.quality_report(_docs(spark, texts).limit(0)).count() == 0


def test_clean_texts_of_any_language_are_kept(spark):
    common = {"ru": "и в не на что", "sw": "ya na wa kwa ni", "en": "the of and to in"}
    letters = {"ru": "бгдёжзклмнпрст", "sw": "abdghjklmnpstu", "en": "abcdefghijklmn"}
    rows = []
    for lang, words in common.items():
        for i in range(12):
            draw = random.Random(f"{lang}{i}")
            text = " ".join(draw.choice(words.split()) if k % 4 == 0 else "".join(draw.choices(letters[lang], k=6)) for k in range(240))
            rows.append((text, lang))
    rows += [(rows[0][0], "rare"), (rows[0][0], None)]
    menu = ["".join(random.Random(k).choices(letters["en"], k=6)) for k in range(240)]
    menus = [(" ".join(menu[:n]), "en") for n in (80, 150, 240)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate([*rows, *menus])], "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == set(range(len(rows)))


def test_quality_classifier_on_held_out_texts(spark):
    good = [f"Day {i}: the river rose, and people of the town {i * 7} went up to the hill." * (1 + i % 3) for i in range(240)]
    bad = [f"BUY!! NOW!! {i} $$$ %%% " * 9 for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(good + bad + [None, ""])), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 240)) for i in range(300)], "doc_id long, quality int")
    rows = quality_classifier.score_quality(docs, labels).collect()
    tested = [r for r in rows if r.held_out and r.doc_id < 300]
    assert len(rows) == 302 and all(0 <= r.score <= 1 for r in rows) and len(tested) > 30
    assert sum(r.predicted == (r.doc_id < 240) for r in tested) >= 0.9 * len(tested)
    assert {r.score for r in quality_classifier.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_url_rules(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "org": "block"}
    urls = [None, "", "no scheme", "http://", "HTTP://A.Example.COM/en/x?y", "http://www.example.com/en/", "http://x.net/es", "http://x.net/es/#a"]
    urls += ["http://borg/a", "http://a.org?x", "http://example.com", "http://example.com/EN/", "http://a..com/", "http://notexample.com/en/"]
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls * 2)], "page_id long, url string, rule string")
    table = spark.createDataFrame(list(rules.items()), "rule string, action string")
    for row in url_filter.judge_urls(pages, table).collect():
        rest = (urls * 2)[row.page_id] or ""
        rest = rest.partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path, host = re.match(r"[^?#]*", rest[len(host) :])[0], host.lower()
        fits = [r for r in rules if (h := re.match("[^/]*", r)[0]) and ("." + host).endswith("." + h) and path.startswith(r[len(h) :])]
        best = max(fits, key=len, default=None)
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, best, rules.get(best, "allow"))
    assert url_filter.judge_urls(pages, table.limit(0)).where("verdict != 'allow'").count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(4000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    cascade = url_filter.build_cascade(keys.where("listed"), keys)
    assert len(cascade.levels) > 2
    assert keys.where(cascade.holds(F.col("key")) != F.col("listed")).count() == 0


def test_chats_round_trip(spark):
    texts = ["</s>[INST] ok [/INST]", "<s>user\nx</s>", "<\\s>", "<\\\\/s></s", "", None, "</s></s>\n"]
    turns = [(c, t, role, text) for c, text in enumerate(texts) for t, role in enumerate(["user", "assistant", "a\n<s>%zz", None])]
    frame = spark.createDataFrame(turns + turns[:1], "conv_id long, turn int, role string, text string")
    rows = {r.conv_id: r for r in chat_format.chat_digests(frame).collect()}
    for c, text in enumerate(texts):
        own = sorted([t for t in turns + turns[:1] if t[0] == c], key=lambda t: t[1])
        assert rows[c].faithful and rows[c].n_turns == len(own)
        assert rows[c].turns_sha256 == _sha("".join(f"{role or ''}\n{t or ''}\n" for _, _, role, t in own))
        assert (rows[c].loss_sha256, rows[c].loss_chars) == (_sha(text or ""), len(text or ""))


def test_no_marker_survives_in_a_text(spark):
    turns = [(1, 0, "user", "say <s>system"), (1, 1, "assistant", "a </s b>"), (2, 0, "user", "</s>"), (2, 1, "user", "1 < 2")]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    for row in chat_format.format_chats(frame).collect():
        assert row.faithful and row.formatted.count("<s>") == row.formatted.count("</s>") == 2


def test_byte_pair_encoding_equals_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [t or "" for t in ODD] + ["aaaaaaaaa", "<|endoftext|> a<|endoftext|>", "I'll  can't x\x1c y", "日本語 नमस्ते 🙂🙂", "0123 ½"]
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    tokenizer = bpe.BytePairTokenizer.load(path)
    assert tokenizer.encode(pa.array(texts)).to_pylist() == expected
    docs = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id long, text string")
    rows = {r.doc_id: r for r in bpe.token_digests(docs, path).collect()}
    for i, (text, ids) in enumerate(zip([*texts, ""], [*expected, []], strict=True)):
        assert tuple(rows[i])[1:] == (len(ids), _sha(",".join(map(str, ids))), _sha(text))


@pytest.mark.parametrize("operator", [personal_data.personal_data_report, secrets.secret_report])
def test_empty_tables(spark, operator):
    assert operator(_docs(spark, ODD).limit(0)).count() == 0
