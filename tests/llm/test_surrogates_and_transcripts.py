"""Surrogates and transcript parsing. All personal data, keys and chats here are made up for the tests."""

from __future__ import annotations

import random

from cadence.llm import surrogates, transcripts

KEY = b"test"


def replaced(spark, texts):
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, kinds string").repartition(3)
    return [r for r in sorted(surrogates.replace_personal_data(df, KEY).collect())]


def test_kind_format_and_reference_are_kept(spark):
    card = "453201511283036"
    card += str(surrogates._luhn(card))
    clean = ["Version 2.0.1 of 1234567812345678 items, e.g. 12-34 @ noon.", "", None, "Mr. and Mrs."]
    out = replaced(spark, [f"Mail Ann.B7@mail.example.com or ann.b7@mail.example.com, +1 (644) 555-7859, 10.1.2.3 and {card}.", "Ring +1-644-555-7859. Mrs Anna Stone met Herr Stone; FRAU. Госпожа Анна Белова", *clean])
    first, second = out[0]["text"], out[1]["text"]
    mails = [w.strip(",") for w in first.split() if "@" in w]
    assert mails[0].lower() == mails[1] != "ann.b7@mail.example.com" and mails[0][0].isupper() and mails[1].endswith(".com")
    phone = "".join(c for c in first.partition("+")[2].partition(",")[0] if c.isdigit())
    assert phone == "".join(c for c in second.partition("+")[2].partition(".")[0] if c.isdigit()) != "16445557859"
    new_card = first.rsplit(" ", 1)[1][:16]
    assert new_card != card and new_card[0] == "4" and surrogates._luhn(new_card[:-1]) == int(new_card[-1])
    anna, family = second.partition("Mrs ")[2].split(" ")[:2]
    assert anna in surrogates.GIVEN["f", "latin"] and f"Herr {family};" in second and family != "Stone"
    assert second.partition("Госпожа ")[2].split(" ")[0] in surrogates.GIVEN["f", "cyrillic"]
    assert out[0]["kinds"] == ["card", "email", "ip", "phone"] and out[0]["n_entities"] == 5
    assert [r["text"] for r in out[2:]] == clean and all(r["n_entities"] == 0 for r in out[2:])


def test_different_entities_stay_different(spark):
    """More people of one family name than given names to draw from, and many numbers of a small format."""
    rng = random.Random(4)
    people = [f"Mr {''.join(rng.choices('abcdefgh', k=6)).capitalize()} Stone" for _ in range(40)]
    phones = [f"+49 30 {k:02} {k * 7 % 100:02}" for k in range(90)]
    out = [r["text"] for r in replaced(spark, people + phones)]
    assert len(set(out)) == len(set(people + phones)) and not set(out) & set(people + phones)
    assert out == [r["text"] for r in replaced(spark, people + phones)]


def test_a_large_family_keeps_one_name(spark):
    rng = random.Random(5)
    people = [f"Mr {''.join(rng.choices('abcdefgh', k=6)).capitalize()} Stone" for _ in range(60)]
    out = [r["text"].split(" ") for r in replaced(spark, [*people, "Mr Stone", "Mr Éé"])]
    assert {x[-1] for x in out[:61]} == {out[60][1]} != {"Stone"} and len({x[1] for x in out[:60]}) == 60
    assert out[61][1] != "Éé"


def test_untitled_mentions_and_plain_phone_numbers(spark):
    first, second = (r["text"] for r in replaced(spark, ["Mr John Smith called. Smith said that John Smith's number is 743-555-3824.", "I Miss You. You know (743) 555-3824; Smithers at 12-34-5678"]))
    given, family = first.split(" ")[1:3]
    phone = first.rsplit(" ", 1)[1].strip(".")
    assert first == f"Mr {given} {family} called. {family} said that {given} {family}'s number is {phone}."
    assert family != "Smith" and phone != "743-555-3824" and f"({phone[:3]}) {phone[4:]};" in second
    assert ". You know" in second and second.endswith("Smithers at 12-34-5678")


def test_formats_without_free_values_get_longer_surrogates(spark):
    """Masks stay; passwords that fill their format, or have no letter or digit, are still replaced."""
    texts = [f"password={p}" for p in ("***", *range(10), "!?!", "тайна")]
    out = [r["text"] for r in replaced(spark, texts)]
    assert out[0] == texts[0] and len(set(out)) == len(texts) and not set(out[1:]) & set(texts)
    assert all(x.partition("=")[2].isdigit() for x in out[1:11])


def test_permutations_are_one_to_one():
    for size in (1, 2, 10, 1000):
        assert sorted(surrogates._permuted(k, size, KEY, "t") for k in range(size)) == list(range(size))


def chats(count, seed):
    """Transcripts in two styles, some turns of several lines."""
    rng, rows = random.Random(seed), []
    for k in range(count):
        marks = {"user": "Q: ", "assistant": "A: "} if k % 2 else {"user": "[me] ", "assistant": "\n"}
        for turn in range(rng.choice((2, 4, 6))):
            role = ("user", "assistant")[turn % 2]
            text = "how is it done?" if role == "user" else "\n".join(["first this is said at some length"] * rng.choice((1, 3)))
            rows.append((k, turn, role, marks[role] + text, text))
    return rows


def test_roles_and_turns_are_recovered(spark):
    schema = "id long, part long, role string, text string, truth string"
    model = transcripts.fit_roles(spark.createDataFrame(chats(200, 1), schema))
    test = chats(60, 2)
    turns = {(r["id"], r["turn"]): r for r in transcripts.parse_transcripts(spark.createDataFrame(test, schema), model).collect()}
    right = sum((r := turns.get((k, turn))) is not None and (r["role"], r["text"]) == (role, truth) for k, turn, role, _, truth in test)
    assert right >= 0.98 * len(test) and turns[1, 0]["rendered"] == "<|user|>\nhow is it done?\n<|end|>"
    odd = spark.createDataFrame([(1, 0, None), (2, 0, ""), (2, 0, ""), (3, 5, "Q: x")], "id long, part long, text string")
    assert {r["id"]: r["text"] for r in transcripts.parse_transcripts(odd, model).collect()} == {1: "", 2: "", 3: "x"}
    assert transcripts.parse_transcripts(odd.limit(0), model).collect() == []


def test_blocks_give_the_same_path(spark, monkeypatch):
    model = transcripts.fit_roles(spark.createDataFrame(chats(200, 1), "id long, part long, role string, text string, truth string"))
    lines = [line for *_, text, _ in chats(40, 3) for line in text.split("\n")]
    monkeypatch.setattr(transcripts, "BLOCK_PARTS", 7)
    cut = transcripts.parse_transcripts(spark.createDataFrame([(1, k, x) for k, x in enumerate(lines)], "id long, part long, text string"), model)
    whole = transcripts.parse_transcripts(spark.createDataFrame([(1, 0, "\n".join(lines))], "id long, part long, text string"), model)
    assert sorted(cut.collect()) == sorted(whole.collect())
