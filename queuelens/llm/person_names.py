"""Word lists for detecting personal names and generating synthetic ones, by script and gender."""

FEMALE = "female"
MALE = "male"
UNKNOWN = "unknown"

# Honorifics that precede a name.
TITLES = {
    FEMALE: "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа госпожа Κυρία κυρία".split(),
    MALE: "Mr Herr Monsieur Señor Господин господин Κύριος κύριος".split(),
    UNKNOWN: "Dr Prof".split(),
}

# Common given names that are not also everyday words.
GIVEN_NAMES = {
    (
        "LATIN",
        FEMALE,
    ): """Alice Amélie Anna Barbara Camille Carmen Charlotte Claudia Elena Elizabeth Emily Emma Fatima
        Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucía Maria María Marie Mary Monika Olivia Patricia
        Priya Sabine Sarah Sophie Susan""".split(),
    (
        "LATIN",
        MALE,
    ): """Ahmed Andreas Andrew Antonio Carlos Charles Daniel David François Hans Jacques James Javier John
        José Joseph Juan Klaus Luis Matthew Michael Miguel Mohammed Nicolas Paul Pedro Peter Philippe Pierre Rahul
        Richard Robert Stefan Thomas William""".split(),
    (
        "CYRILLIC",
        FEMALE,
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "CYRILLIC",
        MALE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("GREEK", FEMALE): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Χριστίνα".split(),
    ("GREEK", MALE): "Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}

# Consonants and vowels used to generate synthetic names.
LETTERS_BY_SCRIPT = {
    "LATIN": ("bdfghklmnprstvz", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу"),
    "GREEK": ("βγδζκλμνπρστ", "αειο"),
}

# Common name suffixes. Cyrillic and Greek family names are gendered; Latin ones mostly aren't.
GIVEN_NAME_SUFFIXES = {
    ("LATIN", FEMALE): ("na", "lia", "ssa", "tta"),
    ("LATIN", MALE): ("mund", "rik", "nio", "bert"),
    ("CYRILLIC", FEMALE): ("на", "лия", "слава"),
    ("CYRILLIC", MALE): ("мир", "слав", "лий"),
    ("GREEK", FEMALE): ("νία", "λίνα", "νίκη"),
    ("GREEK", MALE): ("νος", "λής", "ρίας"),
}
FAMILY_NAME_SUFFIXES = {
    ("LATIN", UNKNOWN): ("ton", "ley", "mann", "rez", "rd"),
    ("CYRILLIC", FEMALE): ("ова", "ева", "ина", "ская"),
    ("CYRILLIC", MALE): ("ов", "ев", "ин", "ский"),
    ("CYRILLIC", UNKNOWN): ("енко", "ук"),
    ("GREEK", FEMALE): ("ου", "άκη"),
    ("GREEK", MALE): ("ος", "ης"),
}
