"""Lowercase word lists used by the gazetteer and context labelers."""

# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = """
    alejandro alice amanda andreas andrew anna antonio barbara carlos carmen catherine charles
    christopher claire daniel david elena elizabeth emily emma francisco françois hans isabel
    isabelle jacques james jane javier jean jennifer jessica john josé joseph juan julia jürgen
    karen klaus laura linda lisa lucía luis manuel maria maría marie mary matthew michael michel
    monika nathalie nicolas olivia patricia paul peter petra pierre richard robert sabine sarah
    sophie stefan susan thomas ursula william wolfgang""".split()
SURNAMES = """
    anderson becker bernard brown davis doe dubois dupont durand fernández fischer garcia garcía
    gonzález hoffmann jackson johnson jones lefebvre leroy lópez martin martínez meyer miller
    moore moreau müller pérez rodríguez sánchez schmidt schneider smith taylor thompson wagner
    weber williams wilson""".split()

# Honorifics that precede a person's name.
TITLES = (
    "mr mrs ms dr prof herr frau mme mlle monsieur madame sr sra señor señora".split()
)

# Terms that mark a capitalised phrase as an organisation, location or other non-person entity.
NON_PERSON_TERMS = """
    airport association avenue bank center church college company corporation county foundation
    general hospital inc institute license limited museum park public river road school software
    street university""".split()

STREET_TYPES = (
    "avenue ave boulevard blvd court drive lane road rd street st way".split()
)

MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo".split()
)
ROLE_MAILBOXES = (
    "abuse admin info no-reply noreply postmaster sales support webmaster".split()
)

# API key prefixes of popular services, and placeholders used for keys in examples.
KEY_PREFIXES = "akia asia aiza ghp_ gho_ glpat- sk- sk_live_ xoxb- xoxp-".split()
PLACEHOLDERS = "changeme example placeholder redacted xxxx your".split()

# Keywords indicating that the following number is a non-personal identifier.
IDENTIFIER_CUES = """
    build invoice isbn item order release section serial sku tracking version""".split()
