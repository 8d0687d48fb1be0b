"""Given names and titles for detecting people, plus alphabets and name suffixes for generating surrogates."""

from __future__ import annotations

from dataclasses import dataclass

FEMALE = "female"
MALE = "male"
UNKNOWN = "unknown"

# Common given names that are not also ordinary words.
GIVEN_NAMES = {
    FEMALE: """
        Alice Amanda Ana Anna Barbara Camille Carmen Catherine Charlotte Claire Elena Elizabeth Emily Emma
        Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret
        Maria María Marie Mary Monika Nancy Nathalie Olivia Patricia Priya Sabine Sandra Sarah Sofia Sophie Susan
        Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна
        Αικατερίνη Βασιλική Ελένη Μαρία Σοφία
    """.split(),
    MALE: """
        Ahmed Alejandro Andreas Andrew Anthony Antonio Bob Carlos Charles Christopher Daniel David François
        George Hans Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis Manuel Matthew Michael
        Miguel Mohammed Nicolas Paul Peter Philippe Pierre Rahul Richard Robert Stefan Thomas William Wolfgang
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей
        Γεώργιος Δημήτρης Ιωάννης Κωνσταντίνος Νίκος
    """.split(),
}

# Honorifics, each optionally followed by a period.
TITLES = {
    FEMALE: "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Srta Госпожа госпожа Κυρία κυρία".split(),
    MALE: "Mr Sir Herr Herrn Monsieur Señor Sr Господин господин Κύριος κύριος".split(),
    UNKNOWN: "Dr Prof Mx".split(),
}


@dataclass(frozen=True)
class NameScript:
    """Name generation rules for one script: consonant-vowel syllables followed by a gender-specific suffix."""

    letters: str
    consonants: str
    vowels: str
    given_endings: dict[str, str]
    family_endings: dict[str, str]


# The last entry is also the fallback for unlisted scripts.
NAME_SCRIPTS = (
    NameScript(
        r"\p{IsCyrillic}",
        "бвгдзклмнпрст",
        "аеиоу",
        {FEMALE: "на лия рина слава", MALE: "н мир слав дор", UNKNOWN: "ня ша ля"},
        {
            FEMALE: "нова лева кина вская",
            MALE: "нов лев кин вский",
            UNKNOWN: "нко вич ных",
        },
    ),
    NameScript(
        r"\p{IsGreek}",
        "βγδζθκλμνπρστ",
        "αειο",
        {FEMALE: "λία νη τρα", MALE: "λος νης τρος", UNKNOWN: "λι νο"},
        {FEMALE: "πούλου δάκη τίδου", MALE: "πουλος δάκης τίδης", UNKNOWN: "γλου νίου"},
    ),
    NameScript(
        r"\p{IsLatin}",
        "bdfgjklmnprstv",
        "aeiou",
        {
            FEMALE: "na lia ra ssa tta",
            MALE: "no rick mund lius bert",
            UNKNOWN: "ley ren lin",
        },
        dict.fromkeys((FEMALE, MALE, UNKNOWN), "son ton ford mann berg rez nier"),
    ),
)

# Replacement characters per script for addresses and keys. The last entry is the fallback for unlisted scripts.
ALPHABETS = {
    r"\p{N}": "0123456789",
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρτυφχψω",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하",
    r"\p{IsHan}": "山川田中大小木林森水金石明华",
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}
