"""Reference data for personal names, by script and gender."""

from typing import NamedTuple

FEMALE, MALE = "female", "male"

# Honorifics that mark the following capitalised words as a name.
TITLES = "Dr Frau Herr Miss Mlle Mme Mr Mrs Ms Prof Señor Señora Sr Sra господин госпожа".split()
# Particles that can precede a family name.
PARTICLES = "da de del den der di du la le van von".split()


class Script(NamedTuple):
    """Common given names by gender, plus the syllables and endings used to generate synthetic family names."""

    given: dict[str, list[str]]
    syllables: list[str]
    endings: dict[str, str]


SCRIPTS = {
    "Latin": Script(
        {
            FEMALE: (
                "Alice Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Isabel Jane Jennifer "
                "Jessica Julia Karen Laura Linda Lisa Lucia Maria Marie Mary Monika Olivia Patricia Sarah Sophie Susan"
            ).split(),
            MALE: (
                "Andreas Antonio Bob Carlos Charles Daniel David George Hans Jacques James Javier John Joseph Juan "
                "Klaus Louis Luis Matthew Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William "
                "Wolfgang"
            ).split(),
        },
        "bal bar cor dal del fen gar hal kel lan lin mar mor nor pel ran ros sel tal van ver wal win zel".split(),
        {FEMALE: "ton", MALE: "ton"},
    ),
    "Cyrillic": Script(
        {
            FEMALE: "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
            MALE: "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
        },
        "бар бел вол гор дан жар зор кал кор лар мар мел нов пол ром сел тар фед".split(),
        {FEMALE: "ова", MALE: "ов"},
    ),
    "Greek": Script(
        {
            FEMALE: "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
            MALE: "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
        },
        "βαλ γαλ δαμ θαν καλ καρ λαμ μαν μαρ νικ παπ σαρ τερ φωτ".split(),
        {FEMALE: "οπούλου", MALE: "όπουλος"},
    ),
}

# Suffixes that identify a feminine family name.
FEMALE_ENDINGS = "ая ева ёва ина ова ά ή η ου ού".split()
