"""Benchmark items hidden in documents that the test makes up."""

import random

from tessera.llm.decontamination import find_leaks


def test_planted_items(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6)))
    noise = lambda n: " ".join(word() for _ in range(n))
    item = "Anna buys 3 apples for 12 dollars and gives Anna's brother Tom 3 of them; how much did one apple cost per day for 5 days?"
    other = "A train with Bella leaves town at 7 and runs 90 km to the sea where Bella waits for 2 hours before the boat leaves again"
    changed = other.replace("Bella", "Carlos").replace("90 km", "75.5 miles").replace("7", "9")
    broken = other.replace("Bella leaves", "Carlos leaves").replace("Bella waits", "Dora waits")
    accented = "été ça être où déjà même forêt hôtel naïve garçon élève château sœur"
    german = "Am Montag bringt der Bauer mit Pferd und Wagen 12 Kisten Birnen zum Markt, wo die Kinder der Stadt Obst und Brot für 3 Taler kaufen"
    docs = [(1, noise(200) + " " + item + " " + noise(50)), (2, noise(40) + ". " + changed), (3, noise(30) + ". " + broken), (4, noise(300)),
            (5, None), (6, ""), (7, " ".join(str(i) for i in range(500))), (8, item.upper()), (9, accented.upper()), (16, noise(20) + " " + german.lower()), (None, item), (1, noise(5))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, slots string").repartition(3)
    bench = spark.createDataFrame([(10, item), (11, other), (11, other), (12, None), (13, "short one"), (15, accented.replace("œ", "Œ")), (16, german), (14, "1 2 3 4 5 6 7 8 9 10 11 12")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in find_leaks(docs, bench).collect()}
    assert set(got) == {(1, 10), (2, 11), (7, 14), (8, 10), (9, 15), (16, 16)}
    assert not got[1, 10].changed and got[2, 11].changed and not got[8, 10].changed
    assert find_leaks(docs.limit(0), bench).count() == find_leaks(docs, bench.limit(0)).count() == 0


def test_short_items_and_items_without_literal_windows(spark):
    items = {1: "What is 17 + 25?", 2: "3 5 8 13 21 34 55 89 144 233", 3: "Name them: Anna Bella Carlos Dora Emil Frida Gustav Hanna Ida", 4: "Yes", 5: "?!", 6: None, 7: "one two three four five six seven"}
    docs = {1: "he asked: WHAT is 17 + 25? what is 17 + 25", 2: "the series 3 5 8 13 21 34 55 89 144 233 goes on", 3: "name them: anna bella carlos dora emil frida gustav hanna ida and so on",
            4: "what is 17 + 26, or 3 5 8 13 21 35 56", 5: "oh yes yes", 6: "", 7: "zero one two three four five six seven eight", 8: "what is 17", 9: "25"}
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    docs = spark.createDataFrame(list(docs.items()), "doc_id long, text string").coalesce(1)
    got = {(r.doc_id, r.item_id): (r.covered, r.changed) for r in find_leaks(docs, bench).collect()}
    assert got == {(1, 1): (1.0, False), (2, 2): (1.0, False), (3, 3): (1.0, False), (5, 4): (1.0, False), (7, 7): (1.0, False)}
