"""Corpus operators against brute force, round trips and planted cases.

All texts are made up for these tests, credentials and addresses included.
"""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slackline.llm import (
    decontamination,
    near_duplicates,
    packing,
    page_text,
    pii,
    quality_model,
    quality_rules,
    repeated_text,
    secret_scan,
    token_files,
    tokenize,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    parts = ["ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zu"]
    return " ".join("".join(rng.choice(parts, rng.integers(1, 5))) for _ in range(words))


ODD_TEXTS = [None, "", "  \n\t ", "word", "Ünï cödé 漢字 🙂", "a" * 30_000, "1" * 3_000, "x y " * 200]


def table(spark, texts, ids=None):
    rows = [(i, t, "en", None, None) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_secrets_match_a_plain_scan_and_unseen_contents_only_are_scanned(spark, tmp_path):
    texts = [*ODD_TEXTS, 'Token = "abcdef123456" and secret=token:abcdefgh', "AKIA" + "A1" * 10, "ff" * 14 + " " + "0a" * 5]
    texts += [texts[8], "é🙂 passwd: hunter2hunter2"]
    docs = table(spark, texts)
    ledger = str(tmp_path / "ledger")
    found = {r.doc_id: r for r in secret_scan.scan_history(docs, ledger).collect()}
    rule = secret_scan.RULES[0]
    for k, text in enumerate(texts):
        want = [m.span() for m in re.finditer(rule.pattern, text or "", re.A) if len(m[2]) >= 6]
        assert [tuple(s) for s in found[k].assign] == want
    assert found[9].access and found[10].hex and len(found) == len(texts)
    before = spark.read.parquet(ledger).count()
    secret_scan.scan_history(table(spark, [texts[8], "new text"]), ledger)
    assert spark.read.parquet(ledger).count() == before + 1


def test_personal_data_is_found_and_masked(spark):
    text = "é mail me.x@mail.example.org, call +1 (555) 010-9999 or 4539 1488 0343 6467 from 10.0.0.255; 1.2.3.999"
    docs = table(spark, [*ODD_TEXTS, text, "a@b.c_d@e.f"])
    rows = {r.doc_id: r for r in pii.find_personal_data(docs).collect()}
    cut = lambda kind: [text[s.start : s.end] for s in rows[8][f"pii_{kind}"]]
    assert cut("email") == ["me.x@mail.example.org"] and cut("phone") == ["+1 (555) 010-9999"]
    assert cut("card") == ["4539 1488 0343 6467"] and cut("ip") == ["10.0.0.255"]
    assert [tuple(s)[:2] for s in rows[9].pii_email] == [(0, 5), (5, 11)]
    masked = pii.mask_personal_data(docs)
    assert masked.columns == docs.columns
    out = {r.doc_id: r.text for r in masked.collect()}
    assert out[8] == "é mail <email>, call <phone> or <card> from <ip>; 1.2.3.999"
    assert out[0] is None and out[4] == ODD_TEXTS[4]


def test_near_duplicates_equal_an_exact_join(spark):
    base = [prose(k, 120) for k in range(12)]
    near = [" ".join([*t.split()[:-4], *prose(99 + k, 4).split()]) for k, t in enumerate(base[:6])]
    texts = [*ODD_TEXTS, *base, *near, *base[:2], base[3].upper(), *[base[0] + f" {k}" for k in range(60)]]
    docs = table(spark, texts)
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts]
    sets = [set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set() for w in words]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates.near_duplicate_groups(docs, width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {k: (len(s), g) for k, (s, g) in enumerate(zip(sets, group))}
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_pairs_at_the_threshold_are_linked_inside_a_dense_group(spark):
    """2,000 texts share 0.76 to 0.795 of their words with each other and 0.80 to 0.85 with one partner each."""
    texts = []
    for k in range(2000):
        own, pair = 30 - k // 2 % 8, 1 + k // 2 % 8 * 2
        texts.append(" ".join([*(f"all{j}" for j in range(240)), *(f"pair{k // 2}x{j}" for j in range(pair)), *(f"own{k}x{j}" for j in range(own))]))
    sets = [set(t.split()) for t in texts]
    words = {w: j for j, w in enumerate(sorted(set().union(*sets)))}
    held = np.zeros((len(texts), len(words)), np.float32)
    for k, s in enumerate(sets):
        held[k, [words[w] for w in s]] = 1
    both, sizes = held @ held.T, held.sum(1)
    near = 100 * both >= 80 * (sizes[:, None] + sizes - both)
    assert (near.sum(1) == 2).all()  # itself and its partner
    rows = near_duplicates.near_duplicate_groups(table(spark, texts), width=1).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(near.argmax(1)))


def test_quality_model_and_rules_tell_junk_from_prose(spark):
    good, junk = [prose(k, 150) for k in range(80)], [prose(k, 150).replace(" ", "!!! ").upper() for k in range(80)]
    docs = table(spark, [*good, *junk, None, ""])
    labels = docs.where("doc_id < 160").select("doc_id", (F.col("doc_id") < 80).cast("int").alias("quality"))
    train, test = labels.where("doc_id % 4 <> 0"), {r.doc_id: r.quality for r in labels.where("doc_id % 4 = 0").collect()}
    scores = {r.doc_id: r.score for r in quality_model.score_quality(docs, quality_model.fit_quality_model(docs, train)).collect()}
    assert np.mean([(scores[k] >= 0.5) == bool(q) for k, q in test.items()]) > 0.95 and len(scores) == 162
    ngrams = quality_rules.fit_ngram_model(quality_rules.labelled_ngrams(docs, train, 100))
    kept = {r.doc_id: r.kept for r in quality_rules.apply_rules(docs, ngrams).collect()}
    assert np.mean([kept[k] == bool(q) for k, q in test.items()]) > 0.95 and not kept[160]
    assert quality_model.fit_quality_model(docs, labels.limit(0)) is None


def test_ngrams_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["", "a", "abc", "abcd é", "x y z", "漢"]
    slots = lambda own: quality_rules.ngram_slots(pa.array(own), *(lambda w, o: (quality_rules.hash_words(w), o))(*quality_rules.split_words(pa.array(own))))
    together = slots(texts)
    for k, text in enumerate(texts):
        for (s, o), (alone, _) in zip(together, slots([text])):
            assert s[o[k] : o[k + 1]].tolist() == alone.tolist()


def test_rule_counts_match_plain_counts(spark):
    texts = [*ODD_TEXTS, "a b c d\na b c\n\na b c\n x\ty & <z>", "é é é é é"]
    for r in quality_rules.apply_rules(table(spark, texts), None).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want


def test_benchmark_passages_are_found_despite_changed_words(spark):
    items = [prose(1000 + k, 30) for k in range(5)]
    changed = items[1].split()
    changed[10] = changed[20] = "other"
    texts = [*ODD_TEXTS, prose(1, 80), f"{prose(2, 40)} {items[0]} {prose(3, 40)}", f"{prose(4, 9)} {' '.join(changed)}"]
    bench = spark.createDataFrame([*enumerate(items), (9, None), (9, "")], "item_id int, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_overlaps(table(spark, texts), bench).collect()}
    assert set(found) == {(9, 0), (10, 1)}
    assert found[9, 0].doc_word == 40 and found[9, 0].n_words == 30 and found[10, 1].n_equal == 28
    assert decontamination.drop_contaminated(table(spark, texts), bench).count() == len(texts) - 2


def test_short_benchmark_items_are_found_with_any_word_changed(spark):
    items = [prose(1100 + k, n) for k, n in enumerate((13, 16, 20))]
    texts, want = [], set()
    for number, item in enumerate(items):
        words = item.split()
        for k in range(len(words)):
            want.add((len(texts), number))
            texts.append(" ".join([prose(1200 + k, 30), *words[:k], "changed", *words[k + 1 :], prose(1300 + k, 30)]))
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_overlaps(table(spark, texts), bench).collect()} == want


def test_longest_overlap_equals_all_runs_tried():
    rng = np.random.default_rng(5)
    for n in (0, 1, 5, 16, 40):
        for _ in range(50):
            same = rng.random(n) < 0.75
            runs = [b - a for a in range(n) for b in range(a + 1, n + 1) if 100 * same[a:b].sum() >= 80 * (b - a)]
            a, b = decontamination.longest_overlap(same)
            assert b - a == max(runs, default=0) and 100 * same[a:b].sum() >= 80 * (b - a)


def test_word_level_encoding_equals_whole_texts(vocabulary):
    texts = [t or "" for t in ODD_TEXTS] + ["a.'s b) c). É.. x́. 9. .5", "  a  b ", "\n\n a b\t c", "it's 'll 123 <|endoftext|> x", "a  b"]
    for name, spaces in (("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)):
        path = os.path.join(vocabulary, name)
        ids, edges = tokenize.encode_texts(pa.array(texts), path, spaces, not spaces)
        whole = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
        assert [ids[a:b].tolist() for a, b in zip(edges, edges[1:])] == [e.ids for e in whole]


def test_words_that_meet_at_line_ends_are_encoded_once(tmp_path, vocabulary):
    path = str(tmp_path / "vocabulary.json")  # a file of its own, so that nothing is remembered yet
    tokenizer = Tokenizer.from_file(os.path.join(vocabulary, "byte_bpe_50k.json"))
    tokenizer.save(path)
    words = prose(31, 12).split()
    texts = [f"{a}.\n{b}" for a in words for b in words] + ["\nab", "a\n", "", "\nb\nc.\nÉd", "x\n\ny", "a\n\u00a0b", "q\n b\n", "it\n's"]
    ids, edges = tokenize.encode_texts(pa.array(texts), path, True)
    assert [ids[a:b].tolist() for a, b in zip(edges, edges[1:])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(tokenize._remembered(path).pieces) < 50


def test_token_files_round_trip(spark, tmp_path, vocabulary):
    texts = [*ODD_TEXTS, prose(5, 300)]
    path = os.path.join(vocabulary, "byte_bpe_50k.json")
    token_files.write_token_files(table(spark, texts, [7, 3, 3, None, 1, 9, 8, 0, 2]), str(tmp_path / "ids"), path, end_id=2)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 3, 7, 8, 9]
    encode = lambda t: [*Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids, 2]
    assert sorted(r.ids for r in rows) == sorted(map(encode, texts))
    ranks = np.array([0, 255, 256, 65_535, 65_536, 1 << 24, 5], np.uint32)
    assert (token_files.decode_ranks(*token_files.encode_ranks(ranks), np.array([7])) == ranks).all()


def test_packing_is_gapless_and_never_below_its_bound(spark, vocabulary):
    rng = np.random.default_rng(1)
    for sizes in (rng.integers(1, 101, 400), np.full(9, 51), np.array([34] * 5 + [66] * 3), np.array([100])):
        sequence, offset, fills = packing.best_fit_decreasing(sizes, 100)
        assert fills.max() <= 100 and fills.sum() == sizes.sum()
        assert packing.fewest_sequences(sizes, 100) <= len(fills)
    assert packing.fewest_sequences(np.full(9, 51), 100) == 9
    docs = table(spark, [*ODD_TEXTS, *[prose(k, 90) for k in range(20)]])
    out = packing.pack_documents(docs, os.path.join(vocabulary, "word_bpe_49k.json"), 256, with_ids=True).toPandas()
    for _, own in out.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 256
    assert (out.ids.map(len) == out.length).all() and out.doc_id.nunique() == 28


def test_page_text_keeps_the_article_only(spark):
    def page(k):
        return (
            f"<html><head><title>t</title></head><body><nav><a>Home</a></nav><div class='ad'>Buy {k}</div><article><h1>T&eacute;st {k}</h1>"
            f"<p>Some <b>bo</b>ld\n text {k}<br>more &lt;{k}&gt;<p>Last {k}</p><p>Read our magazine</p><div class='comments'><p>Nice!</p></div>"
            f"</article><script>var x='<p>no</p>'</script><footer>(c)</footer></body></html>"
        )

    rows = [(k, "http://a.example.com/x", page(k)) for k in range(10)] + [(10, None, None), (11, "bad", "a < b"), (12, "", "<p>x</p>y")]
    got = {r.page_id: r for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3].text == "Tést 3 Some bold text 3 more <3> Last 3"  # the line that all pages share belongs to the template
    assert (got[10].text, got[11].text, got[12].text) == ("", "a < b", "x y") and got[3].n_chars == len(got[3].text)


def test_copies_of_one_page_do_not_hide_the_template(spark):
    pages = [f"<h1>Text {k}</h1><p>Read our magazine</p>" for k in range(10)] + ["<h1>Copy</h1>"] * 3000
    rows = spark.createDataFrame([(k, "http://a.example.com/x", p) for k, p in enumerate(pages)], "page_id long, url string, html string")
    assert {r.text for r in page_text.extract_pages(rows).collect()} == {"Copy", *(f"Text {k}" for k in range(10))}


def test_only_texts_at_a_template_place_are_left_out(spark):
    def page(k):
        return (
            f"<div class='x{k}'><p>Read our magazine</p></div><div class=post><h1>Text {k}</h1><h2>Introduction</h2><p>Why {k}</p>"
            f"<p>Read our magazine</p><h2>Results</h2><p>What {k}</p></div><div class=z><h2>Contact</h2><p>By post</p></div>"
        )

    pages = [page(k).replace("<p>Read our magazine</p><h2>R", "<h2>R" if k % 2 else "<ul><li>Read our magazine</ul><h2>R") for k in range(12)]
    rows = spark.createDataFrame([(k, "http://a.example.com/x", p) for k, p in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_pages(rows).collect()}
    assert got[3] == "Text 3 Introduction Why 3 Results What 3"
    assert page_text.main_text(pages[3]) == "Read our magazine Text 3 Introduction Why 3 Results What 3 Contact By post"


@pytest.mark.parametrize(
    "page",
    [
        "<div class='layout sidebar-right'><article><p>One</p><p>two</p></article><aside>Other things of all kinds</aside></div>",
        "<nav>Many other pages to read</nav><div class='post no-comments'><p>One</p><p>two</p></div>",
        "<form id=login><h1>One</h1><p>two</p><div class=comments><article>Nice</article></div></form>",
        "<article><h1>One</h1><p class=ad>Buy<p>two</p><div class=comments><article>Nice</article><article>Bad</article></div></article>",
        "<main><h1>One</h1><p>two</p><article class=comment><p>Nice</p></article></main><div class=related><article>Else</article></div>",
    ],
)
def test_a_region_that_holds_the_article_stays(page):
    assert page_text.main_text(page) == "One two"


@pytest.mark.parametrize(
    "page",
    [
        "<head><title>t</title><body><p>One</p><p>two</p>",
        "<head><title>t</title><meta charset=utf-8><p>One</p><p>two</p>",
        "<head><script>x = '<body>'</script><title>t</title></head><body><p>One</p><p>two</p>",
        "<body><svg class=share><p>One</p><p>two</p>",
        "<body><button class=share><p>One</p><button>b</button><select><p>two</p><select><option>c</select>",
        "<body><p>One</p><p>two</p><script>var x = '<p>no</p>'",
    ],
)
def test_elements_without_an_end_tag_hide_no_text(page):
    assert page_text.main_text(page) == "One two"


@pytest.mark.parametrize("common", [repeated_text.COMMON, 1])
def test_repeated_strings_are_removed_as_brute_force_does(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_text, "COMMON", common)
    shared = prose(50, 70)
    texts = [*ODD_TEXTS, f"{prose(51, 40)} {shared} end", f"start {shared}", shared[:199], prose(52, 60), prose(53, 50), prose(53, 50), None]
    edited = prose(54, 200).split(" ")
    texts += [" ".join([*edited[:k], f"edit{k}", *edited[k + 1 :]]) for k in (20, 90, 95, 160)]
    texts += [f"{prose(55 + k, 30)} {edited[5]} {' '.join(edited[60:99])} {prose(65 + k, 30)}" for k in range(5)]
    texts += ["q " + "abcdefghij" * 22 + prose(80, 60), f"{prose(81, 80)} {prose(82, 50)} and {prose(82, 50)}"]
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for d in data:
        for k in range(len(d) - 199):
            seen[d[k : k + 200]] = seen.get(d[k : k + 200], 0) + 1
    for r in repeated_text.remove_repeated_text(table(spark, texts)).collect():
        d = data[r.doc_id]
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - 199):
            gone[k : k + 200] |= seen[d[k : k + 200]] > 1
        kept = bytes(np.frombuffer(d, np.uint8)[~gone])
        assert hashlib.sha256(bytes(r.kept)).digest() == hashlib.sha256(kept).digest() and r.n_removed == gone.sum()


def test_runs_of_equal_strings_stay_whole_however_many_parts_are_sorted(spark, monkeypatch):
    edited = prose(54, 200).split(" ")
    texts = [" ".join([*edited[:k], f"edit{k}", *edited[k + 1 :]]) for k in range(20, 180, 8)]
    given, counts = repeated_text.equal_strings, {}
    for size in (repeated_text.PART_BYTES, 300):
        monkeypatch.setattr(repeated_text, "PART_BYTES", size)
        found = []
        monkeypatch.setattr(repeated_text, "equal_strings", lambda *args: found.append(given(*args)) or found[0])
        repeated_text.remove_repeated_text(table(spark, texts)).collect()
        windows = F.sum(F.octet_length("strings") / 8)
        counts[size] = found[0].agg(F.count("*"), windows).first()
    (_, whole), (rows, runs) = counts.values()
    assert rows <= runs == whole < 20 * len(texts)
