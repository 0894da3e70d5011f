"""All persons, numbers and secrets in these texts are made up for the tests."""

import random
import re

from curata.llm.pii import ALPHABETS, GIVEN_NAMES, Surrogates, replace_entities, replace_personal_data

FOUND = {
    "email": ["the.72@mail3.example.com", "É.LÉA+X@MAIL.EXAMPLE.ORG"], "phone": ["+1 (040) 555-0631", "(040) 555-0631", "040-555-0631"],
    "card": ["4111111111111111", "4242 4242 4242 4242"], "ip": ["192.0.2.17"], "ssn": ["078-05-1120"],
    "iban": ["DE89 3704 0044 0532 0130 00"], "name": ["Anna Smith", "Иван Петров", "Елена Иванова"],
    "secret": ["254ca002228af484f240146ffd26ba4415598ee8"],
}
CLEAN = ["This work is licensed under version 3, 2024-01-31, 12:30:05.", "Pages 100-200 cost 1,500.25 in 1999", "Section 1.2.3.4.5", "a@b",
         "token = name", "Der die das. " * 50, "", "THE!! OF!!", "x*** 12### 3.14"]


def test_every_kind_is_found_and_keeps_its_form():
    for kind, texts in FOUND.items():
        for entity in texts:
            text = f'so token = "{entity}" end' if kind == "secret" else f"see {entity}, and {entity}!"
            new, spans = replace_entities(text, Surrogates("k"))
            assert {s["kind"] for s in spans} == {kind} and entity not in new, (entity, new)
            made = {new[s["start"]:s["end"]] for s in spans}
            assert len(made) == 1
            if kind not in ("email", "name", "ip"):
                form = lambda t: re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", t)))
                assert kind == "secret" or form(made.pop()) == form(entity)


def test_names_are_found_by_several_cues_and_in_later_mentions():
    for text, gone in (("we met Fatima Khan there", "Fatima Khan"), ("see John A. Smith, please", "John A. Smith"), ("ask Dr. Okonkwo today", "Okonkwo"),
                       ("written by J. R. Okafor", "Okafor"), ("and J. Okafor", "Okafor"), ("J. Okafor wrote", "Okafor"), ("Zanele Mokoena said no", "Zanele Mokoena"), ("my name is Zanele Mokoena", "Zanele Mokoena")):
        new, spans = replace_entities(text, Surrogates("k"))
        assert spans and not any(part in new for part in gone.split() if len(part) > 2), new
    new, spans = replace_entities("Anna Smith called. Smith said", Surrogates("k"))
    family = new.split()[1]
    assert family != "Smith" and new.split()[3] == family and len(spans) == 2
    assert replace_entities("It was plan B. Then we left for New York. E. Otherwise not.", Surrogates("k"))[1] == []


def test_ordinary_words_are_no_persons():
    for text in ("Dear Valued Customer, a Customer is a Customer.", "Contact Support Team for Support", "The White House said so; the House", "at Victoria Station, a Station",
                 "We live in San Diego.", "San Diego said no", "St. Paul is a town", "Contact Better Widgets: better in all ways"):
        assert replace_entities(text, Surrogates("k")) == (text, [])


def test_names_in_capitals():
    made = Surrogates("k")
    new, spans = replace_entities("ANNA SMITH met Anna Smith", made)
    first, second = (new[s["start"]:s["end"]] for s in spans)
    assert first == second.upper() and "Smith" not in new and "SMITH" not in new and second.istitle()


def test_no_surrogate_is_another_entity_of_the_text():
    for names in (GIVEN_NAMES["latin", "f"][:30], GIVEN_NAMES["cyrillic", "m"], GIVEN_NAMES["latin", "m"]):
        for key in "abc":
            new, spans = replace_entities(" met ".join(names), Surrogates(key))
            made = [new[s["start"]:s["end"]] for s in spans]
            assert len(set(made)) == len(names) == len(spans) and not set(made) & set(names)
    near = [f"10.0.0.{i}" for i in range(200)]
    made = Surrogates("k")
    chain = near + [made.of("ip", ip) for ip in near]  # half of them are the others' surrogates
    new, spans = replace_entities(" ".join(chain), made)
    assert len(set(new.split()) - set(chain)) == len(set(chain)) == 400


def test_clean_texts_stay():
    for text in CLEAN:
        assert replace_entities(text, Surrogates("k")) == (text, [])


def test_different_entities_stay_different_and_spelling_does_not_matter():
    made = Surrogates("k")
    assert len({made.permute("x", f"{i:03d}", ALPHABETS) for i in range(1000)}) == 1000
    rng = random.Random(2)
    for kind, make in (("ip", lambda: ".".join(str(rng.randrange(256)) for _ in range(4))), ("card", lambda: str(rng.randrange(10**15, 10**16)))):
        entities = {make() for _ in range(3000)}
        assert len({made.of(kind, e) for e in entities}) == len(entities)
    assert made.of("email", "AB.7@MAIL.EXAMPLE.COM") == made.of("email", "ab.7@mail.example.com").upper()
    assert made.of("phone", "(040) 555-0631").translate(str.maketrans("", "", "() -")) == made.of("phone", "040-555-0631").replace("-", "")
    assert Surrogates("other").of("card", "4111111111111111") != made.of("card", "4111111111111111")


def test_names_keep_gender_and_script_and_cards_their_check_digit():
    made = Surrogates("k")
    assert made.of("name", "Елена Иванова").endswith("ова") and made.of("name", "Иван Петров").split()[0] != "Иван"
    card = made.of("card", "4111111111111111")
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(card)))) % 10 == 0


def test_table(spark):
    docs = spark.createDataFrame([(1, "mail a.1@x.example.com", "r"), (2, None, None), (3, "", "r"), (None, "1" * 200_000, "r"), (1, "mail a.1@x.example.com", "r")],
                                 "doc_id long, text string, replaced string")
    rows = replace_personal_data(docs).collect()
    assert sorted(len(r.replaced) for r in rows) == [0, 0, 0, 1, 1]
    assert len({r.text for r in replace_personal_data(docs, "a").union(replace_personal_data(docs, "b")).where("doc_id = 1").collect()}) == 2
    assert len({r.text for r in rows}) == 4 and replace_personal_data(docs.limit(0)).count() == 0
