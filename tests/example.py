"""A small invented course: five people, thirteen events, two progress copies.
All names, emails and rows are made up for the tests. The as-of date is
2024-01-30 (a Tuesday) and the tracked programme 'Programme A'."""

import datetime as dt

AS_OF = dt.date(2024, 1, 30)
P = "Programme A"
EXPORTED = dt.date(2024, 1, 30)


def email(i):
    return f"{i}@example.com"


MEMBERS = [
    (email("a"), "Ana", "Roy", "actif", dt.datetime(2023, 9, 1)),
    (email("b"), "Bo", "Li", "actif", dt.datetime(2023, 9, 1)),
    (email("c"), "Cy", "Do", "actif", dt.datetime(2023, 9, 1)),
    (email("x"), "Xe", "No", "actif", dt.datetime(2023, 9, 1)),
]

ROSTER = [
    ("Ana", "Roy", "Ana Roy", email("a"), "G1", dt.date(2023, 9, 1)),
    ("Bo", "Li", "Bo Li", email("b"), "G1", dt.date(2023, 9, 1)),
    ("Cy", "Do", "Cy Do", email("c"), "G2", dt.date(2023, 9, 1)),
    ("Noa", "Vu", "Noa Vu", email("n"), "G2", dt.date(2023, 9, 1)),
]


def _progress(i, rate, hours):
    return (email(i), None, None, rate, None, None, hours, 0, 10, 0.0)


PROGRESSION = [_progress("a", 50, "12.57 h"), _progress("b", 24, "3 h"),
               _progress("c", 10, "1.5 h"), _progress("x", 90, "40.0 h")]

HISTORY = [_progress("a", 40, "10.04 h") + (dt.date(2024, 1, 23),),
           _progress("b", 20, "2.5 h") + (dt.date(2024, 1, 23),)]

CURRICULUM = [(P, "Section 2", "2.9 JOINTURES"), (P, "Section 2", "2.10 Fenêtres")]


def _ev(i, action, programme, duration, when):
    return (email(i), action, programme, "Espace", duration, "192.0.2.1", when, EXPORTED)


EVENTS = [
    _ev("a", "Consultation de la leçon 2.9 Jointures", P, "00:10:00", "samedi 27 janvier 2024 09h00"),
    _ev("a", "Connexion", None, None, "dimanche 28 janvier 2024 08h00"),
    _ev("a", "Consultation de la leçon 2.10 Fenêtres", P, "00:05:00", "dimanche 28 janvier 2024 08h05"),
    _ev("a", "Consultation de la leçon 3.1 Tests", P, "00:01:30", "dimanche 28 janvier 2024 08h20"),
    _ev("a", " Connexion ", None, None, "lundi 29 janvier 2024 08h00"),
    _ev("a", "Connexion", None, None, "lundi 29 janvier 2024 18h00"),
    _ev("a", "Connexion", None, None, "mardi 30 janvier 2024 07h00"),
    _ev("b", "Connexion", None, None, "mercredi 10 janvier 2024 10h00"),
    _ev("b", "Consultation de la leçon 1.1 Intro", P, "00:04:00", "mercredi 10 janvier 2024 10h05"),
    _ev("b", "Consultation de la leçon 1.2 Outils", P, "01:00:00", "lundi 29 janvier 2024 11h00"),
    _ev("n", "Connexion", None, None, "lundi 29 janvier 2024 12h00"),
    _ev("x", "Connexion", None, None, "lundi 29 janvier 2024 13h00"),
    _ev("b", "Déconnexion", None, None, "Lundi 29 Janvier 2024 14h00"),
]

MANIFEST = [("members", dt.datetime(2024, 1, 30, 6, 0)), ("progression", dt.datetime(2024, 1, 30, 6, 5))]
