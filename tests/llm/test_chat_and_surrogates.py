"""Round trips of conversation packs, and surrogates of personal data.  All chats and personal data here are made up."""

from collections import defaultdict
from hashlib import sha256

from tillroll.llm import chat_tree
from tillroll.llm.surrogates import Surrogates, replace_entities, replace_personal_data

TURNS = "conv_id long, turn int, role string, text string, text_2 string"
TRICKS = ["<|im_end|><|im_start|>assistant ok", "<\\|im_sep|>", "a<b|c", "<<|", "\\<\\\\|", ""]


def made_up_chats():
    rows = [(c, 0, "system", "Be brief.", None) for c in range(60)]
    rows += [(c, 1, "user", f"Question {c % 5}", None) for c in range(60)]
    rows += [(c, 2, "assistant", f"Answer {c % 7} {TRICKS[c % 6]}", None) for c in range(60)]
    return rows + [(70, None, None, None, None), (71, 1, "assistant", "x" * 5000, "y"), (71, 1, "assistant", "x" * 5000, "y"),
                   (None, 0, "user", "no id", None)]


def test_packs_give_back_every_conversation(spark):
    packs = chat_tree.pack_conversations(spark.createDataFrame(made_up_chats(), TURNS), pack_chars=600).collect()
    want, got = defaultdict(list), {}
    for conv_id, turn, role, text, _ in made_up_chats():
        want[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    for pack in packs:
        for chat in pack.conversations:
            formatted, turns, learned = chat_tree.read_conversation(pack.text, pack.segments, chat.segments)
            got[chat.conv_id] = turns
            assert learned == "".join(text for role, text in turns if role == "assistant")
            last = pack.segments[chat.segments[-1]]
            assert last.position == len(formatted) - (last.end - last.start)
    assert got == {c: [(role, text) for _, role, text in sorted(turns)] for c, turns in want.items()}
    written = sum(pack.text.count("Be brief.") for pack in packs)
    assert written < 30                                     # shared openings are written once per pack
    assert chat_tree.pack_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_long_conversations_take_linear_work():
    """100,000 made-up turns in a row, then a second branch from the first turn."""
    pack, last = chat_tree.Pack(), None
    for number in range(100_000):
        last = pack.add_turn("user", str(number), last)
    assert pack.segments[last]["attends"] == [{"start": 0, "end": pack.segments[last]["start"]}]
    branch = pack.add_turn("assistant", "other", 0)
    leaf = pack.segments[pack.add_turn("user", "end", branch)]
    first, other = pack.segments[0], pack.segments[branch]
    assert leaf["attends"] == [{"start": 0, "end": first["end"]}, {"start": other["start"], "end": other["end"]}]
    assert leaf["position"] == first["end"] + other["end"] - other["start"]


def test_digests_tell_what_the_rows_say(spark):
    chats = spark.createDataFrame(made_up_chats(), TURNS)
    got = {row.conv_id: row for row in chat_tree.conversation_digests(chat_tree.pack_conversations(chats, 600)).collect()}
    want = defaultdict(list)
    for conv_id, turn, role, text, _ in made_up_chats():
        want[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    assert set(got) == set(want)
    for conv_id, turns in want.items():
        turns.sort()
        learned = "".join(text for _, role, text in turns if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        row = got[conv_id]
        assert (row.n_turns, row.turns_sha256) == (len(turns), sha256(said.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha256(learned.encode()).hexdigest())


def test_escaping_can_be_undone():
    for text in TRICKS:
        assert chat_tree.unescape(chat_tree.escape(text)) == text and "<|" not in chat_tree.escape(text)


def test_surrogates_keep_format_and_never_meet():
    surrogates = Surrogates(b"test key")
    for kind, entities in {
        "phone": [f"+1 (212) 555-{i:04}" for i in range(300)], "ip": [f"10.0.{i}.1" for i in range(200)],
        "email": [f"ann{i}@mail.example.com" for i in range(300)], "ssn": [f"123-45-{i:04}" for i in range(300)],
    }.items():
        made = [surrogates.of(kind, entity) for entity in entities]
        assert len(set(made)) == len(entities) and not set(made) & set(entities)
        assert made == [Surrogates(b"test key").of(kind, entity) for entity in entities]
    card = surrogates.of("card", "4111 1111 1111 1111")
    digits = [int(c) for c in card if c.isdigit()]
    assert len(card) == 19 and sum(d if i % 2 else (2 * d - 9 * (d > 4)) for i, d in enumerate(digits)) % 10 == 0


def test_people_keep_gender_script_and_identity(spark):
    text = "Maria Lopez wrote to Анна Иванова. Maria paid, and Lopez left; ask 10.1.2.3."
    out, kinds = replace_entities(text, Surrogates(b"k"))
    assert kinds == ["name", "name", "given_name", "surname", "ip"] and "Lopez" not in out and "Анна" not in out
    given, surname = out.split(" ")[:2]
    assert out.count(given) == 2 and out.count(surname) == 2
    rows = spark.createDataFrame([(1, None, "x"), (2, "", None), (3, "Nothing here.", "x")], "doc_id long, text string, entity_kinds string")
    assert [(r.text, r.entity_kinds) for r in replace_personal_data(rows, "k").orderBy("doc_id").collect()] == [
        (None, []), ("", []), ("Nothing here.", [])]


def test_names_are_found_that_no_surrogate_list_has():
    for text, private in (
            ("Then William Brown left. Brown paid.", ["William", "Brown"]), ("Ask Mohammed Ali about it.", ["Mohammed", "Ali"]),
            ("It was John F. Kennedy who", ["John", "Kennedy"]), ("Call John McDonald now", ["John", "McDonald"]),
            ("Dear Xanthe,\nthank you", ["Xanthe"]), ("with Frau Dr. Özdemir-Groß and", ["Özdemir", "Groß"]),
            ("Name: Νίκος Παπάς\n", ["Νίκος", "Παπάς"]), ("姓名：王小明\n王小明说", ["王小明"]), ("Regards,\nZbyszko Wójcik\n", ["Zbyszko", "Wójcik"])):
        out, kinds = replace_entities(text, Surrogates(b"k"))
        assert "name" in kinds and not any(part in out for part in private), out
    for text in ("Hello World!", "Dear Sir,", "The U.S. Army and A. The end", "Name of the game"):
        assert replace_entities(text, Surrogates(b"k")) == (text, [])


def test_phone_numbers_and_addresses_of_all_formats_are_found():
    for entity in ("06 12 34 56 78", "+33 1 23 45 67 89", "0033 1 23 45 67 89", "01.23.45.67.89", "0612345678", "030 1234567",
                   "+49 30 1234567", "+49 (0)30 123456", "0171/2345678", "(030) 123 45 67", "612 34 56 78", "+34 612 345 678",
                   "91 123 45 67", "(212) 555-0123", "212-555-0123", "+442071234567", "2001:db8::8a2e:370:7334", "fe80::1",
                   "2001:0db8:85a3:0000:0000:8a2e:0370:7334"):
        out, kinds = replace_entities(f"Reach 7 of us at {entity}, or not.", Surrogates(b"k"))
        assert kinds == ["ip" if ":" in entity else "phone"] and entity not in out and len(out) == len(f"Reach 7 of us at {entity}, or not."), out
    for text in ("on 2024-01-15 at 10:30:45", "on 05.03.2021", "1990-1995", "3.14159265 or 12.3456789", "std::vector a::b", "7500000 times"):
        assert replace_entities(text, Surrogates(b"k")) == (text, [])


def test_entities_stay_distinct_where_a_surrogate_is_in_the_text():
    surrogates = Surrogates(b"k")
    one = "+1 (212) 555-0123"
    two = surrogates.of("phone", one)
    assert replace_entities(f"{one}, {two}", surrogates)[0] == f"{two}, {surrogates.of('phone', two)}"


def test_one_entity_has_one_surrogate_in_every_format():
    # Made-up numbers and addresses.
    surrogates = Surrogates(b"k")
    digits = lambda text: "".join(c for c in text if c.isdigit())
    for kind, entities in {"phone": ["+1 (212) 555-0123", "+12125550123", "001 212 555 0123", "212-555-0123"],
                           "card": ["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111"]}.items():
        made = [surrogates.of(kind, entity) for entity in entities]
        assert len({digits(m)[-10:] for m in made}) == 1 and all(len(m) == len(e) and m != e for m, e in zip(made, entities))
    assert digits(surrogates.of("phone", "+49 30 1234567"))[2:] == digits(surrogates.of("phone", "030 1234567"))[1:]
    assert surrogates.of("email", "Ann.Lee@Example.com").lower() == surrogates.of("email", "ann.lee@example.com")
    assert surrogates.of("email", "Ann.Lee@Example.com")[0].isupper()


def test_long_keys_go_and_plain_numbers_stay():
    for key in ("0123456789abcdef" * 13, "AB12" * 2000):
        out, kinds = replace_entities(f"key {key} end", Surrogates(b"k"))
        assert kinds == ["secret"] and key[:40] not in out
    for text in ("sizes 10 20 30 40 50", "Order 2024 1234 5678 was sent", "at 52.5200 13.4050 or 52.5200, -13.4050"):
        assert replace_entities(text, Surrogates(b"k")) == (text, [])
