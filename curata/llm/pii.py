"""Replacing personal data and secrets in texts by surrogates of the same kind and form.

Each surrogate is a keyed permutation of the original's letters and digits within
their alphabets. Equal entities therefore get equal surrogates in every document,
different ones get different ones, and no table of originals is ever kept. Case,
separators, lengths, a name's script and gender, and whether a card number's
check digit is right stay as they were.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.common import map_rows

#: Session setting that holds the secret key.
KEY_SETTING = "spark.curata.secret"
#: Given names by script and gender. A name's surrogate comes from its own list.
GIVEN_NAMES = {
    ("latin", "f"): ["Alice", "Anna", "Clara", "Emily", "Emma", "Eva", "Jane", "Julia", "Laura", "Linda", "Maria", "Mary", "Olivia", "Sarah", "Sofia", "Susan",
                     "Aisha", "Amanda", "Amina", "Ana", "Andrea", "Angela", "Anita", "Anne", "Barbara", "Carmen", "Caroline", "Catherine", "Charlotte", "Chloe",
                     "Christine", "Deborah", "Elena", "Elizabeth", "Fatima", "Hannah", "Helen", "Ingrid", "Isabella", "Jennifer", "Jessica", "Karen", "Katharina",
                     "Layla", "Leila", "Lucia", "Margaret", "Marie", "Mei", "Michelle", "Nancy", "Nicole", "Patricia", "Priya", "Rebecca", "Sabine", "Sophie",
                     "Stephanie", "Ursula", "Victoria", "Yasmin", "Yuki", "Zeynep"],
    ("latin", "m"): ["Carlos", "Daniel", "David", "Hans", "James", "John", "Juan", "Lucas", "Michael", "Paul", "Peter", "Pierre", "Robert", "Thomas", "Walter", "William",
                     "Abdullah", "Adam", "Ahmed", "Alexander", "Ali", "Andrew", "Anthony", "Antonio", "Arjun", "Benjamin", "Brian", "Charles", "Christopher",
                     "Diego", "Edward", "Fernando", "François", "George", "Hassan", "Henry", "Hiroshi", "Ibrahim", "Jean", "Jorge", "Joseph", "José", "Jürgen",
                     "Kevin", "Klaus", "Luis", "Matthew", "Mehmet", "Miguel", "Mohamed", "Mohammed", "Muhammad", "Omar", "Patrick", "Pedro", "Rajesh", "Richard",
                     "Samuel", "Stefan", "Steven", "Timothy", "Wei", "Wolfgang", "Yusuf"],
    ("cyrillic", "f"): ["Анна", "Екатерина", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Татьяна"],
    ("cyrillic", "m"): ["Александр", "Алексей", "Андрей", "Дмитрий", "Иван", "Михаил", "Николай", "Сергей"],
}
_LIST_OF = {name.lower(): names for names in GIVEN_NAMES.values() for name in names}

#: Alphabets whose characters only replace each other.
ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "àáâãäåæçèéêëìíîïñòóôõöøùúûüý", "абвгдежзийклмнопрстуфхцчшщъыьэюя"]
#: The same with vowels apart, so that surnames stay readable.
SOUNDS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåæèéêëìíîïòóôõöøùúûüý", "çñ", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "йъь"]
HEX = ["0123456789abcdef"]

#: Titles before a surname, and words before or after a full name, that tell of a person.
TITLES = r"(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Señora?|Monsieur|Madame)\b\.?"
BEFORE = r"(?:[Nn]ame(?:[ ]is|:)|[Nn]amed|[Cc]ontact|[Dd]ear|[Rr]egards,|[Ss]incerely,|[Ss]igned)"
AFTER = r"(?:said|says|wrote|writes|told|asked|replied|called|phoned|emailed|added|explained)\b"
#: Words that begin sentences, and so are no surname after a full stop, nor the start of a name.
STARTS = (r"(?:The|Then|There|These|They|This|That|Those|It|Its|He|She|We|You|If|In|On|At|As|An|And|But|For|From|So|To|When|Where|What|Who|How|Why|My|Our|Your|His|Her"
          r"|Sir|Madam|Der|Die|Das|Ein|Eine|Es|Er|Sie|Wir|Und|Aber|Le|La|Les|Un|Une|Il|Elle|El|Los|Las|Una|Он|Она|Это|Мы|Но|На|По)\b")
#: Words that make what they stand in a place, a body or a form of address instead of a person.
NO_PERSONS = {"Account", "Agency", "Airport", "All", "Association", "Avenue", "Bank", "Board", "Bridge", "Bureau", "Center", "Centre", "Church", "City", "Client", "Clients",
              "Club", "Colleague", "Colleagues", "College", "Commission", "Committee", "Company", "Corporation", "Council", "County", "Court", "Customer", "Customers",
              "Department", "Desk", "Editor", "Everyone", "Falls", "Foundation", "Friend", "Friends", "Government", "Group", "Guest", "Help", "Hospital", "Hotel", "House",
              "Institute", "Island", "Library", "Limited", "Manager", "Member", "Members", "Ministry", "Museum", "News", "Office", "Palace", "Party", "Press", "Reader",
              "Readers", "River", "Road", "Sales", "School", "Service", "Services", "Square", "Station", "Street", "Support", "Team", "Theatre", "Times", "Tower",
              "Union", "University", "User", "Users"}
#: Words before a given name that make it a place.
PLACE_STARTS = {"San", "Santa", "Santo", "São", "Saint", "St", "Fort", "Port", "Lake", "Mount", "Cape"}

_GIVEN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_GIVEN_UPPER = _GIVEN.upper()
_UPPER = r"(?:(?![a-zа-яß-ÿ])[^\W\d_]){2,}"
_CAPITAL = rf"(?!{STARTS})[^\W\d_a-zа-яß-ÿ][^\W\d_]+(?:-[^\W\d_]+)?"
_INITIAL = r"[A-ZА-Я]\."
_ENTITY = re.compile(rf"""
    (?<![\w.%+-])(?P<email>[\w.%+-]{{1,64}}@\w[\w-]*(?:\.\w[\w-]*)+)
  | \b(?i:token|secret|password|passwd|pwd|api[_ -]?key|access[_ -]?key|private[_ -]?key)["']?\s*[:=]\s*["']?
        (?P<secret>(?=[^\s"']*\d)[\w+/=.~-]{{8,}})
  | (?<![\w-])(?P<key>(?:AKIA|ghp_|sk-|xox[bap]-)[\w-]{{16,}}|(?=[0-9a-fA-F]*\d)(?=[0-9]*[a-fA-F])[0-9a-fA-F]{{32,}})(?![\w-])
  | (?<![\w.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){{3}}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?!\.?\w)
  | (?<![\w+])(?P<phone>\+1[ .-]?\(?\d{{3}}\)?[ .-]?\d{{3}}[ .-]?\d{{4}}|\+\d{{1,3}}(?:[ .-]?\(?\d{{2,5}}\)?){{2,4}}(?!\.\d)|\(\d{{3}}\)[ ]?\d{{3}}[ .-]\d{{4}}|\d{{3}}[.-]\d{{3}}[.-]\d{{4}})(?!\w)
  | (?<!\w)(?P<iban>[A-Z]{{2}}\d{{2}}(?:[ ]?[A-Z0-9]{{4}}){{3,7}}(?:[ ]?[A-Z0-9]{{1,3}})?)(?!\w)
  | (?<!\w)(?P<card>\d(?:[ -]?\d){{12,18}})(?!\w)
  | (?<![\w-])(?P<ssn>\d{{3}}-\d{{2}}-\d{{4}})(?![\w-])
  | \b(?=[^\W\d_a-zа-я])(?:
        (?P<name>(?:{_GIVEN})\b(?:(?:[ ](?:{_INITIAL}|(?:{_GIVEN})\b)){{0,3}}[ ]{_CAPITAL})?)\b
      | (?P<name_upper>(?:{_GIVEN_UPPER})\b(?:[ ](?:{_INITIAL}|(?:{_GIVEN_UPPER})\b)){{0,3}}[ ]{_UPPER}(?:-{_UPPER})?)\b
      | {TITLES}[ ](?P<name_titled>(?:{_INITIAL}[ ]?){{0,3}}{_CAPITAL}(?:[ ]{_CAPITAL})?)\b
      | (?P<name_initials>(?:{_INITIAL}(?:[ ]?{_INITIAL}){{1,2}}|(?<=[a-zа-я,;:(][ ]){_INITIAL})[ ]{_CAPITAL})\b
      | (?P<name_acting>(?:{_CAPITAL}[ ](?:{_INITIAL}[ ])?|{_INITIAL}[ ]){_CAPITAL})(?=[ ]{AFTER}))
  | \b{BEFORE}[ ](?P<name_told>{_CAPITAL}[ ](?:{_INITIAL}[ ])?{_CAPITAL})\b
""", re.VERBOSE)
#: A text without any of these holds no entity.
_HINT = re.compile(rf"[0-9@]|\b(?=[^\W\d_a-zа-я])(?:(?:{_GIVEN}|{_GIVEN_UPPER})\b|{TITLES}|{_INITIAL}[ ])|\b(?:{BEFORE}|{AFTER})".replace("[ ]", " "))
_NAME_PART = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)?")
_WHOLE = re.compile(r".+", re.DOTALL)
_SEPARATORS = re.compile(r"[\W_]+")
_LAST_WORD = re.compile(r"([^\W\d_]+)\.?[ ]\Z")
#: Surrogates that are tried for an entity before one that the text mentions is taken after all.
TRIES = 100


class Surrogates:
    """Makes surrogates with a secret key."""

    def __init__(self, key: str):
        self.key = hashlib.sha256(key.encode()).digest()
        self.made: dict[tuple[str, str, int], str] = {}
        self.turn = 0

    def _number(self, kind: str, turn: int, value: int, bound: int) -> int:
        text = f"{kind}|{turn}|{value}{f'|{self.turn}' if self.turn else ''}".encode()
        return int.from_bytes(hashlib.blake2b(text, key=self.key, digest_size=48).digest(), "big") % bound

    def permute(self, kind: str, text: str, alphabets: list[str]) -> str:
        """Permute the texts of the same form: characters change within their alphabet and keep their case."""
        low = text.lower() if len(text.lower()) == len(text) else text
        digits = [(i, alphabet) for i, c in enumerate(low) for alphabet in alphabets if c in alphabet]
        form = kind + "".join(str(alphabets.index(a)) for _, a in digits)
        half = len(digits) // 2
        values, sizes = [], []
        for part in (digits[:half], digits[half:]):
            value, size = 0, 1
            for i, alphabet in part:
                value, size = value * len(alphabet) + alphabet.index(low[i]), size * len(alphabet)
            values.append(value)
            sizes.append(size)
        for turn in range(8):  # a Feistel network: each half is shifted by a keyed function of the other
            side = turn % 2
            values[side] = (values[side] + self._number(form, turn, values[1 - side], sizes[side])) % sizes[side]
        out = list(text)
        for value, part in zip(values, (digits[:half], digits[half:])):
            for i, alphabet in reversed(part):
                value, place = divmod(value, len(alphabet))
                out[i] = alphabet[place].upper() if text[i].isupper() else alphabet[place]
        return "".join(out)

    def _digits(self, kind: str, text: str, keep: int = 0) -> str:
        """Permute the digits, whatever stands between them, but for the first keep."""
        places = [i for i, c in enumerate(text) if c.isdigit()][keep:]
        out = list(text)
        for i, c in zip(places, self.permute(kind, "".join(text[i] for i in places), ALPHABETS)):
            out[i] = c
        return "".join(out)

    def _email(self, text: str) -> str:
        user, _, host = text.rpartition("@")
        host, _, top = host.rpartition(".")
        ending = ".EXAMPLE" if top.isupper() else ".example"  # a top-level domain that is never in use
        return f"{self.permute('user', user, ALPHABETS)}@{self.permute('host.' + top.lower(), host, ALPHABETS)}{ending}"

    def _card(self, text: str) -> str:
        def check(number: str) -> int:
            return sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(number)))) % 10

        last = max(i for i, c in enumerate(text) if c.isdigit())
        body = self._digits("card", text[:last])
        old, new = (check("".join(filter(str.isdigit, t))) for t in (text[:last], body))
        return f"{body}{(int(text[last]) + old - new) % 10}{text[last + 1:]}"

    def _ip(self, text: str) -> str:
        parts = [int(part) for part in text.split(".")]
        halves = [parts[0] * 256 + parts[1], parts[2] * 256 + parts[3]]
        for turn in range(8):
            halves[turn % 2] = (halves[turn % 2] + self._number("ip", turn, halves[1 - turn % 2], 1 << 16)) % (1 << 16)
        return ".".join(str(x) for half in halves for x in divmod(half, 256))

    def _name_part(self, part: str) -> str:
        names = _LIST_OF.get(part.lower(), ())
        if names and self.turn < len(names):  # after that many others, a name of any letters
            at = [name.lower() for name in names].index(part.lower())
            new = names[(at + 1 + self._number("given", 0, len(names), len(names) - 1)) % len(names)]
            return new.upper() if part.isupper() else new
        ending = next((e for e in ("ская", "ский", "ова", "ева", "ина") if part.endswith(e)), "")
        start = new = part[:len(part) - len(ending)]
        for _ in range(9):  # a part is hardly ever its own surrogate that often
            new = self.permute("family" + ending, new, SOUNDS)
            if new != start:
                break
        return new + ending

    def of(self, kind: str, text: str, turn: int = 0) -> str:
        """The surrogate of an entity, or another one for each turn; only an initial can be its own.

        A name is given part by part, so that a surname has the same surrogate wherever it stands.
        """
        if (kind, text, turn) not in self.made:
            if len(self.made) > 100_000:
                self.made.clear()
            self.turn = turn
            make = {"email": self._email, "card": self._card, "ip": self._ip, "name": lambda t: _NAME_PART.sub(lambda part: self._name_part(part[0]), t),
                    "phone": lambda t: self._digits("phone", t, keep=t.startswith("+")),
                    "ssn": lambda t: self._digits("ssn", t),
                    "iban": lambda t: t[:2] + self.permute("iban", t[2:], ALPHABETS)}.get(kind)
            if make is None:
                alphabets = HEX if re.fullmatch("[0-9a-fA-F]+", text) else ALPHABETS
                start = re.match("AKIA|ghp_|sk-|xox[bap]-|", text).end()
                make = lambda t: t[:start] + self.permute("secret", t[start:], alphabets)
            new = make(text)
            while new == text and kind != "name":  # going on along the permutation keeps it one-to-one
                new = make(self._digits("again", new))
            self.made[kind, text, turn] = new
        return self.made[kind, text, turn]


def _entities(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of what is personal or secret in the text.

    A capitalised pair that only the words around it make a person is none if the
    text also writes one of its words small.
    """
    found, small = [], None
    for m in _ENTITY.finditer(text):
        kind, _, cue = m.lastgroup.partition("_")
        start, end = m.span(m.lastgroup)
        if kind == "name":
            parts = _NAME_PART.findall(m[m.lastgroup])
            before = _LAST_WORD.search(text, max(start - 8, 0), start)
            if parts[0] in PLACE_STARTS or before and before[1] in PLACE_STARTS or any(part.title() in NO_PERSONS for part in parts):
                continue
            if cue in ("acting", "told"):
                small = {word for word in _NAME_PART.findall(text) if word.islower()} if small is None else small
                if any(part.lower() in small for part in parts):
                    continue
        found.append((kind, start, end))
    return found


def _plain(text: str) -> str:
    return _SEPARATORS.sub("", text).lower()


def _turns(entities: dict[str, tuple[str, str]], surrogates: Surrogates) -> dict[str, int]:
    """For each entity of a text, by its form without separators, which of its surrogates to take.

    That is the first, the same in all texts, unless the text mentions an entity like it.
    Those then get one that neither stands for another entity nor is one.
    """
    first = {key: _plain(surrogates.of(*entity)) for key, entity in entities.items()}
    taken = set(entities).union(new for new in first.values() if new not in entities)
    turns = dict.fromkeys(entities, 0)
    for key, new in first.items():
        if new in entities:
            turns[key] = next((turn for turn in range(1, TRIES) if _plain(surrogates.of(*entities[key], turn)) not in taken), TRIES)
            taken.add(_plain(surrogates.of(*entities[key], turns[key])))
    return turns


def replace_entities(text: str, surrogates: Surrogates) -> tuple[str, list[dict]]:
    """The text with surrogates, and where they stand in it: kind, start and end.

    No surrogate equals another entity, or part of a name, that the same text mentions,
    and different ones get different surrogates. A part of a name that was found is
    replaced wherever else the text mentions it.
    """
    if not _HINT.search(text):
        return text, []
    found = _entities(text)
    parts = {part for kind, start, end in found if kind == "name" for part in _NAME_PART.findall(text[start:end]) if len(part) > 1}
    if parts:
        taken, mentions = 0, []
        for m in _NAME_PART.finditer(text):
            while taken < len(found) and found[taken][2] <= m.start():
                taken += 1
            if m[0] in parts and (taken == len(found) or m.end() <= found[taken][1]):
                mentions.append(("name", *m.span()))
        found = sorted(found + mentions, key=lambda x: x[1])
    pieces = [(kind, m[0]) for kind, start, end in found for m in (_NAME_PART if kind == "name" else _WHOLE).finditer(text[start:end]) if len(m[0]) > 1]
    turns = _turns({_plain(piece): (kind, piece) for kind, piece in pieces}, surrogates)
    out, spans, at, size = [], [], 0, 0
    for kind, start, end in found:
        pattern = _NAME_PART if kind == "name" else _WHOLE
        new = pattern.sub(lambda m: surrogates.of(kind, m[0], turns.get(_plain(m[0]), 0)), text[start:end])
        out += [text[at:start], new]
        size += start - at
        spans.append({"kind": kind, "start": size, "end": size + len(new)})
        size, at = size + len(new), end
    return "".join(out) + text[at:], spans


def replace_personal_data(docs: DataFrame, key: str | None = None) -> DataFrame:
    """All columns of docs with surrogates in text, and replaced, an array of (kind, start, end) in the new text.

    Finds e-mail addresses, phone, card, bank account and social security numbers,
    IP addresses, passwords and access tokens, and names of persons: by a listed given
    name, a title, initials, or words around that tell of a person, and then wherever
    the text mentions a part of them again. Null and empty texts stay as they are, with
    an empty array.

    Who knows the key can reverse the surrogates. Without one, the session's setting
    spark.curata.secret is taken, or else a random key that nobody keeps; tables
    written with different keys don't match each other.
    """
    key = key or docs.sparkSession.conf.get(KEY_SETTING, None) or secrets.token_hex(32)

    def replace(batches: Iterator[list[pa.Array]]) -> Iterator[list[pa.Array]]:
        surrogates = Surrogates(key)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for (texts,) in batches:
            results = [replace_entities(text.as_py() or "", surrogates) for text in texts]
            yield [pa.array([new if old.is_valid else None for old, (new, _) in zip(texts, results)], pa.string()),
                   pa.array([spans for _, spans in results], kind)]

    return map_rows(docs, [F.col("text")], replace, "text string, replaced array<struct<kind:string,start:int,end:int>>")
