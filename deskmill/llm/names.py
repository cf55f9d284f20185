"""Common personal names, used to detect person mentions and to generate their surrogates."""

# Given names by script and gender.
GIVEN_NAMES = {
    ("LATIN", "female"): (
        "Alice Amelia Ana Anna Barbara Camille Carmen Charlotte Chloé Claire Elena Elizabeth Emily Emma Greta Hannah "
        "Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria Marie Mary María "
        "Monika Olivia Patricia Petra Sabine Sarah Sofia Sophie Susan Ursula"
    ).split(),
    ("LATIN", "male"): (
        "Andreas Andrew Antoine Antonio Bob Carlos Charles Christopher Daniel David Diego François Hans Henry Jacques "
        "James Javier John Joseph José Juan Jürgen Klaus Louis Lukas Manuel Matthew Michael Miguel Nicolas Oliver "
        "Pablo Paul Peter Philippe Pierre Richard Robert Stefan Thomas William Wolfgang"
    ).split(),
    (
        "CYRILLIC",
        "female",
    ): "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "CYRILLIC",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Павел Сергей".split(),
    (
        "GREEK",
        "female",
    ): "Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "GREEK",
        "male",
    ): "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος".split(),
}

# Family names by script, and by gender for names with a gendered suffix.
FAMILY_NAMES = {
    ("LATIN", "any"): (
        "Anderson Becker Bernard Clark Davis Dubois Durand Evans Fernández Fischer García González Harris Hoffmann "
        "Johnson Jones Laurent Lefebvre Lewis López Martínez Meyer Miller Moreau Müller Pérez Robinson Rodríguez "
        "Schmidt Schneider Smith Sánchez Taylor Thompson Wagner Weber Williams Wilson"
    ).split(),
    (
        "CYRILLIC",
        "any",
    ): "Бондаренко Коваленко Кравчук Мельник Ткаченко Шевченко".split(),
    (
        "CYRILLIC",
        "female",
    ): "Васильева Волкова Иванова Кузнецова Морозова Петрова Попова Смирнова Соколова".split(),
    (
        "CYRILLIC",
        "male",
    ): "Васильев Волков Иванов Кузнецов Морозов Петров Попов Смирнов Соколов".split(),
    ("GREEK", "any"): "Αντωνίου Γεωργίου Δημητρίου Νικολάου Οικονόμου".split(),
    ("GREEK", "female"): "Αγγελοπούλου Καραγιάννη Μακρή Παπαδάκη Παπαδοπούλου".split(),
    ("GREEK", "male"): "Αγγελόπουλος Καραγιάννης Μακρής Παπαδάκης Παπαδόπουλος".split(),
}

# Family name suffixes that indicate gender.
GENDERED_ENDINGS = {
    "female": ("ова", "ева", "ина", "ая", "πούλου", "η", "ή"),
    "male": ("ов", "ев", "ин", "ий", "ς"),
}

# Honorifics that precede a name.
TITLES = {
    "female": "Mrs Ms Miss Mme Madame Frau Sra Señora Doña госпожа κυρία".split(),
    "male": "Mr Sir Monsieur Herr Herrn Sr Señor господин κύριος".split(),
    "any": "Dr Prof Mx".split(),
}
