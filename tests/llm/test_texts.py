"""Text operators on small built rows, against plain versions of what they promise."""

import os
import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from contractlens.llm import leaks, main_text, near_text, packing, private_data, quality, token_lengths, tokens, toxicity
from contractlens.llm.queries import vocabulary

random.seed(4)
NAMES = ["ba", "ne", "ti", "ro", "lu", "se", "mo", "ka", "di", "fe"]
LONG = "word " * 60_000


def words(n: int) -> list[str]:
    return ["".join(random.choices(NAMES, k=random.randint(1, 4))) for _ in range(n)]


def docs(spark, texts, first=0):
    """Rows with repeated ones, a null text, and columns named as results are."""
    rows = [(first + i, text, "x", 1.5) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, score double")


def test_near_texts_match_all_pairs(spark):
    texts = [None, "", "!!", "one two", "One, two!", LONG]
    for _ in range(12):
        base = words(80)
        for edits in (0, 1, 2, 5, 12):
            copy = list(base)
            for at in random.sample(range(80), edits):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    rows = docs(spark, texts)
    found = {r["doc_id"]: r for r in near_text.near_texts(rows.union(rows.limit(3))).collect()}
    sets = []
    for text in texts:
        own = re.findall("[a-z]+", (text or "").lower())
        sets.append({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    links = {i: {j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)}
    assert {i: r["n_links"] for i, r in found.items()} == {i: len(x) for i, x in links.items()}
    for i, near in links.items():
        assert all(found[i]["group_id"] == found[j]["group_id"] for j in near)
        assert found[i]["kept"] == (found[i]["group_id"] == i)
    assert near_text.near_texts(rows.limit(0)).count() == 0


def test_chance_meetings_do_not_join_groups(spark):
    one, other = (np.random.default_rng(i).integers(0, 256, 168, dtype=np.uint8) for i in (1, 2))
    near = other.copy()
    near[:20] += 1
    rows = [(i, [7, i], x.tobytes()) for i, x in enumerate([one, one, other, near])]  # all share the first prefix
    signed = spark.createDataFrame(rows, "id long, prefixes array<long>, signature binary")
    assert {(r["id"], r["component"]) for r in near_text.candidate_groups(signed, 0.8).collect()} == {(0, 0), (1, 0), (2, 2), (3, 2)}


def test_meetings_in_the_sorted_labels(spark):
    trees, longest = near_text.TREES, near_text.LONGEST
    signed = np.random.default_rng(3).integers(0, 2, (90, trees * longest), dtype=np.uint8)
    signed[40:60] = signed[7]  # equal labels, which several tasks may hold
    found = near_text.count_meetings(spark.createDataFrame([(i, x.tobytes()) for i, x in enumerate(signed)], "id long, signature binary"))
    labels = signed.reshape(90, trees, longest)
    for tree in (0, 5, trees - 1):
        assert [90 - len({x[tree, :n].tobytes() for x in labels}) for n in range(longest + 1)] == found[tree].tolist()


def test_prefixes_are_shortened_where_few_meet():
    meetings = np.zeros((24, 11), np.int64)
    even = near_text.prefix_lengths(meetings, 0.8, 0.997)
    assert max(even) - min(even) <= 1
    meetings[0] = np.arange(11)[::-1] * 1000  # one tree has a common prefix
    for lengths in (even, near_text.prefix_lengths(meetings, 0.8, 0.997)):
        assert 1 - np.prod([1 - 0.8**n for n in lengths]) >= 0.997
    assert lengths[0] == 10 and max(lengths[1:]) < 8
    assert set(near_text.prefix_lengths(meetings, 0.1, 0.9999)) == {1}


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_text, "BLOCK", 4)
    monkeypatch.setattr(near_text, "SHINGLES", 200)
    base = words(80)
    texts = [" ".join([*base, str(i)]) for i in range(30)] + [" ".join(base)] * 5
    found = near_text.near_texts(docs(spark, texts)).collect()
    assert len(found) == 35 and {(r["n_links"], r["group_id"]) for r in found} == {(34, 0)}


def test_leaks_with_edits_are_found_and_others_are_not(spark):
    items = [" ".join(words(40)) for _ in range(5)]
    inside = lambda text: " ".join(words(50)) + " " + text + " " + " ".join(words(50))
    typo = items[1][:60] + "#q" + items[1][61:]
    rows = docs(spark, [inside(items[0]), inside(typo), inside(items[2].upper().replace(" ", ", ")), inside(items[3][:100]), inside("é"), None, "", LONG])
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, ""), (11, "short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in leaks.find_leaks(rows, benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1), (2, 2), (3, 3)}
    assert rows.first()["text"][found[0, 0]["start"] : found[0, 0]["end"]] == items[0]
    assert found[0, 0]["edits"] == 0 < found[1, 1]["edits"]
    assert leaks.find_leaks(rows, benchmark.limit(0)).count() == 0 == leaks.find_leaks(rows.limit(0), benchmark).count()


def test_leaks_beside_a_replaced_phrase_are_found():
    rng = random.Random(7)
    item = "".join(rng.choices("abcdefghijklmnopqrst", k=200))
    for phrase, least in (("?" * 15, 90), ("u" * 15, 90), ("u" * 40, 75)):  # made-up damage to a copied text
        half = (200 - len(phrase)) // 2
        [(*_, wrong, share)] = leaks.Passages([1], [item]).find(pa.array(["vw " * 30 + item[:half] + phrase + item[half + len(phrase) :] + " xy" * 30]))
        assert share * 200 >= least and wrong <= np.ceil(leaks.RATE * share * 200)
    assert leaks.Passages([1], [item]).find(pa.array(["vw " * 30 + item[:50] + "u" * 100 + item[150:]])) == []


def test_leaks_with_an_edit_near_an_end_are_found():
    rng = random.Random(8)
    for size in (40, 63, 64, 70, 87):
        item = "".join(rng.choices("abcdefghijklmnopqrst", k=size))
        for at in (0, 2, 9, 11, size - 10, size - 1):
            copy = "vw " * 30 + item[:at] + "z" + item[at + 1 :] + " xy" * 30  # one made-up typing error
            assert [x[1] for x in leaks.Passages([1], [item]).find(pa.array([copy]))] == [1]


def test_repetitive_texts_need_little_memory():
    item, other = "0 1 " * 250, "one two three four five six seven eight nine ten eleven twelve thirteen"
    passages = leaks.Passages([7, 8], [item, other])
    tracemalloc.start()
    found = passages.find(pa.array(["0 1 " * 250_000, "0 1 " * 20_000 + other + " 0 1" * 20_000, None], pa.large_string()))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(r, i, wrong, share) for r, i, _, _, wrong, share in found] == [(0, 7, 0, 1), (1, 7, 0, 1), (1, 8, 0, 1)]
    assert peak < 1e9


def test_portions_find_what_the_whole_does(monkeypatch):
    said = [" ".join(words(60)) for _ in range(6)]
    texts = pa.array([" ".join([*words(300), said[i % 6], *words(200), said[i % 5][: 200 + i], *words(20)]) for i in range(12)], pa.large_string())
    passages = leaks.Passages(list(range(6)), said)
    whole = passages.find(texts)
    monkeypatch.setattr(leaks, "PAIRS", 700)
    assert len(whole) >= 12 and [x[:2] for x in passages.find(texts)] == [x[:2] for x in whole]


def test_edit_distance_within_a_band():
    assert [leaks.edits(b"kitten", b"sitting", most) for most in (3, 2)] == [3, 3]
    assert leaks.edits(b"abc", b"", 1) == 2 and leaks.edits(b"ab", b"b", 1) == 1


def test_main_text_leaves_out_all_but_the_article():
    page = (
        "<html><head><title>no</title><script>if (a<b) '</p>'</script></head><body><header>no</header><nav><a href=x>no</a></nav>"
        "<div class='cookie-notice'>no</div><div id=story><h1>Title</h1><p>One, two &amp;\n three<br>four<p>Five <b>six</b>.<ul><li>a<li>b</ul>"
        "<form>no</form></div><div class=comments><p>no, no, no, no</p></div><footer>no</footer>"
    )
    assert main_text.extract_main_text(page) == "Title\nOne, two & three four\nFive six.\na\nb"
    for odd in ("", "<p", "</div></p>", "<!-- open", "<script>x", "<div>" * 5000):
        assert main_text.extract_main_text(odd) == ""
    assert main_text.extract_main_text("<article>x <i>y") == "x y"
    assert main_text.extract_main_text("1 < 2") == "1 < 2"  # no tag begins there


def test_main_text_inside_a_wrapper_named_after_a_side_part():
    side = "<div class=comments><article class=comment><p>no, no</p></article></div><div class=sidebar><p>no</p></div>"
    for name in ("wrap has-sidebar", "with-comments", "sidebar-layout", "hasSidebar"):
        for inner in ("<article><p>One.</p><p>Two.</p></article>", "<main><p>One.</p><p>Two.</p></main>"):
            assert main_text.extract_main_text(f"<body><div class='{name}'><div>{inner}</div>{side}</div>") == "One.\nTwo."
        story = "<p>One, two and three.</p><p>Four, five and six.</p>"
        page = f"<body><nav>no</nav><div class='{name}'>{story}<div class=comments><p>no</p></div></div><footer>no</footer>"
        assert main_text.extract_main_text(page) == "One, two and three.\nFour, five and six."


def test_main_text_keeps_short_sections():
    long = "<p>" + "One, two, three, four, five, six and seven. " * 8 + "</p>"
    links = "<div><ul><li><a href=x>no</a><li><a href=y>no</a></ul></div>"
    for open_, close in (("<div>", "</div>"), ("<section><div>", "</div></section>")):
        page = f"<body>{links}<div>{open_}<h1>Title</h1>{long * 4}{close}{open_}<h2>More</h2><p>A short end.</p>{close}{open_}Last words.{close}</div>{links}"
        assert main_text.extract_main_text(page).split("\n")[5:] == ["More", "A short end.", "Last words."]
        assert main_text.extract_main_text(page).startswith("Title\nOne, two")


def test_main_text_keeps_article_text_whatever_its_names():
    page = "<body><article><p>One, two.</p>{}<p>End.</p></article></body>"
    kept = [
        '<p title="the hidden truth">A.</p>', '<div class="x hidden">A.</div>', '<h2 id="related-work">A.</h2>', '<p class="share-price">A.</p>',
        '<section class="social-policy"><p>A.</section>', '<ol id="menu"><li>A.</ol>', '<p>A<span class="share-price">.</span>',
    ]
    out = [
        "<p hidden>A.</p>", '<div class="a"hidden="">A.</div>', '<div class="comments"><p>A.</div>', "<div class=share-buttons>A.</div>", '<div class="adSlot">A.</div>',
        "<ul class=related-posts><li><a href=x>A.</a></ul>", '<section id="newsletter-box"><p>A.</section>', "<form>A.</form>", "<p>\n<a class=share>A.</a>",
    ]
    assert {main_text.extract_main_text(page.format(part)) for part in kept} == {"One, two.\nA.\nEnd."}
    assert {main_text.extract_main_text(page.format(part)) for part in out} == {"One, two.\nEnd."}


def test_main_texts_keeps_rows(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "u", "<article>a</article>"), (2, "u", "<article>a</article>")], "page_id long, url string, html string")
    assert sorted(r["text"] for r in main_text.main_texts(pages).collect()) == ["", "a", "a"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    odd = [None, "", " ", "a  b\n\n c ", "<|endoftext|> x", "日本 語", "it's  's", LONG]
    return odd + [". ".join(" ".join(words(random.randint(1, 30))) for _ in range(random.randint(1, 60))) for _ in range(150)]


def test_subword_ids_match_the_tokenizer_file(texts):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = tokens.subword_encoder(vocabulary())
    assert encode("<|endoftext|>") == [50256]
    ends = ["a.  <|endoftext|>  b<|endoftext|><|endoftext|>\n\n<|endoftext|", "one two  <|endoftext|> " * 200]
    gaps = [" " * 1_000_000 + "a", "a" + " " * 5000, "\n" * 5000 + "x", " \n\t" * 3000 + "\nq", "a " * 300 + "\u3000" * 5000 + "\x1cz", " " * 5000 + "<|endoftext|>"]
    for text in texts[1:] + ends + gaps:
        assert tokens.subword_ids(encode, text, 500).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packing_is_an_exact_round_trip(spark, texts):
    encode = tokens.subword_encoder(vocabulary())
    pieces = [r.asDict() for r in packing.pack(docs(spark, texts), vocabulary(), 256).collect()]
    back = {i: b"".join(p["ids"] for p in sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])) for i in range(len(texts))}
    assert all(np.frombuffer(back[i], np.uint32).tolist() == [*encode(text or ""), packing.END] for i, text in enumerate(texts))
    filled: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + len(p["ids"]) // 4
    assert max(filled.values()) <= 256
    assert packing.pack(docs(spark, texts).limit(0), vocabulary()).count() == 0


def test_cheapest_cuts_match_all_choices():
    for _ in range(200):
        places = np.unique(np.array(random.sample(range(1, 60), 12)))
        if np.diff(places, prepend=0).max() > 16:
            continue
        prices = np.array(random.choices([0, 2, 9], k=len(places)))
        best = {0: 0}
        for at, price in zip(places.tolist(), prices.tolist(), strict=True):
            cost = lambda size: 0 if size in (8, 4) else 16 - size
            best[at] = min(best[i] + cost(at - i) for i in best if at - i <= 16) + price + packing.SEQUENCE
        cuts = packing.cut(places, prices, 16)
        price = dict(zip(places.tolist(), prices.tolist(), strict=True))
        sizes = np.diff([0, *cuts])
        assert sum(0 if s in (8, 4) else 16 - s for s in sizes) + sum(price[c] + packing.SEQUENCE for c in cuts) == best[int(places[-1])]


def test_context_limits(spark, texts):
    encode = tokens.subword_encoder(vocabulary())
    sizes = np.array([len(encode(text or "")) for text in texts])
    rows = token_lengths.context_limits(token_lengths.length_histogram(docs(spark, texts), vocabulary())).collect()
    assert sum(r["documents"] for r in rows) == len(texts)
    for r in rows:
        assert r["tokens_total"] == sizes.sum() and r["longer"] == (sizes > r["length"]).sum()
        assert r["tokens_kept"] == np.minimum(sizes, r["length"]).sum()
        assert r["quantile"] == pytest.approx((sizes <= r["length"]).mean())


def test_private_data_matches_plain_patterns(spark):
    # All numbers, addresses and keys are made up for the test.
    made_up = [
        None, "", "a@b.c_d@e.f x@y.zé 1.2.3.4.5.6.7.8 999.1.1.1 001.2.3.4", "+1 (555) 123-4567 " * 300, "4111 1111 1111 1111, +4111111111111111 " + "7" * 30_000,
        "é" * 3000 + " a@b.co 4111-1111-1111-1111", 'token = "0123abcd4567ef890123abcd4567ef890123abcd"', "tel. 0555 1234567", LONG,
    ]
    rows = private_data.find_private_data(docs(spark, made_up))
    rows = rows.withColumn("safe", private_data.redact(rows["text"], rows["spans"])).collect()
    digits = lambda said: re.sub("[^0-9]", "", said)
    luhn = lambda said: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits(said)[::-1])) % 10 == 0
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda said: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda said: all(int(x) <= 255 for x in said.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda said: 14 <= len(digits(said)) <= 19 and luhn(said)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda said: 10 <= len(digits(said)) <= 15),
    }
    for row in rows:
        text = row["text"] or ""
        want = [(m.start(), k, m.end(), kind) for k, (kind, (pattern, good)) in enumerate(plain.items()) for m in re.finditer(pattern, text) if good(m[0])]
        assert [tuple(x) for x in row["base"]] == [(a, b, kind) for a, _, b, kind in sorted(want)]
        assert set(row["base"]) <= set(row["spans"])
        out, end = "", 0
        for a, b, kind in row["spans"]:
            out += text[end:a] + f"[{kind.upper()}]" if a >= end else ""
            end = max(end, b)
        assert (row["safe"] or "") == out + text[end:]
    assert rows[6]["safe"].startswith('token = "[SECRET]') and rows[7]["safe"] == "tel. [NUMBER]"


def test_long_runs_take_no_longer_than_their_length(spark):
    # Addresses and runs made up for the test; the quick way takes well under a second for each.
    runs = [f"a@b.co {c * 1_000_000} x@y.zz" for c in "-.x7_"] + ["a@b.co" + "_" * 300_000 + "@y.zz"]
    began = time.monotonic()
    rows = private_data.find_private_data(docs(spark, runs)).select("doc_id", "base").collect()
    assert time.monotonic() - began < 60
    assert all([x["kind"] for x in r["base"] if x["kind"] == "email"] == ["email"] * 2 for r in rows)


def test_phone_numbers_with_an_area_code_in_brackets_are_found_whole(spark):
    made_up = ["call me at (212) 555-1234, or", "tel. (415) 555-0199", "Phone: (303) 555-7788. 20 people"]  # numbers made up for the test
    rows = private_data.find_private_data(docs(spark, made_up))
    safe = [r["safe"] for r in rows.select(private_data.redact(rows["text"], rows["spans"]).alias("safe")).collect()]
    assert safe == ["call me at [NUMBER], or", "tel. [NUMBER]", "Phone: [NUMBER]. 20 people"]
    made = private_data._examples(spark, 1200)
    assert made.where("kind = 'number' and label = 1 and said like '(___) ___-____'").count() == 100


def test_every_learned_weight_is_found():
    keys = np.random.default_rng(3).integers(1, 2**63, 100_000, dtype=np.uint64) * np.uint64(2)
    keys[:5] = np.arange(7, 12, dtype=np.uint64)  # all in one slot
    values = np.arange(1, len(keys) + 1, dtype=np.float32)
    weights = toxicity.Weights(keys, values)
    assert (weights(keys[None]) == values - np.float32(toxicity.DRIFT)).all()
    assert (weights(keys[None, 5:] + np.uint64(1)) == -np.float32(toxicity.DRIFT)).all()


def test_maximal_segments_are_disjoint_and_hold_the_best():
    for _ in range(200):
        weights = np.array(random.choices([-2.0, -1.0, 0.5, 1.0, 3.0], k=25))
        found = toxicity.maximal_segments(weights)
        best = max([0.0, *(weights[i:j].sum() for i in range(25) for j in range(i + 1, 26))])
        assert max([0.0, *(s for *_, s in found)]) == pytest.approx(best)
        assert all(a[1] <= b[0] for a, b in zip(found, found[1:], strict=False))
        assert all(weights[a:b].sum() == pytest.approx(s) for a, b, s in found)


@pytest.mark.parametrize("score", [toxicity.score_toxicity, quality.score_quality])
def test_classifiers_learn_a_marked_word(spark, score):
    texts = [" ".join([*words(60), *(["badword"] * (i % 2)), *words(60)]) for i in range(600)] + [None, "", LONG]
    rows = docs(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(400, None), (None, 1)], "doc_id long, label int")
    found = {r["doc_id"]: r["score"] for r in score(rows, labels).collect()}
    assert len(found) == len(texts) and all(0 <= x <= 1 for x in found.values())
    assert np.mean([(found[i] >= 0.5) == i % 2 for i in range(400, 600)]) >= 0.95
    assert score(rows.limit(0), labels.limit(0)).count() == 0
