import pytest

from proxima.llm.decontamination import benchmark_matches, template, tokens
from proxima.llm.ngram_join import near_duplicate_groups
from samples import documents, frame


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80), (2, 60)])
def test_near_duplicates_match_brute_force(spark, n, percent):
    rows, sets = documents(), {}
    for i, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j : j + n]) for j in range(max(1, len(words) - n + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    got = near_duplicate_groups(frame(spark, rows), n, percent).collect()
    assert sorted(map(tuple, got)) == sorted((i, len(sets[i]), find(i)) for i in sets)


def test_no_documents(spark):
    assert near_duplicate_groups(frame(spark, [])).count() == 0


# Made-up questions and documents for this test.
QUESTION = "A train with 12 cars leaves for Anna at noon and then Anna waits 3 hours until the other train with 12 cars comes"


def test_changed_slots_are_found_if_consistent(spark):
    def asked(number, name):
        return f"some text before it. {QUESTION.replace('12', number).replace('Anna', name)} and more text"

    texts = [asked("12", "Anna"), asked("47", "Bertha"), asked("47", "Bertha").replace("47", "48", 1), "nothing of the kind", None, ""]
    docs = frame(spark, [(i, text, "en", "s", "x", 1) for i, text in enumerate(texts)])
    items = spark.createDataFrame([(7, QUESTION), (7, QUESTION), (8, None), (9, "too short")], "item_id LONG, text STRING")
    got = {(row.doc_id, row.item_id): row.same_values for row in benchmark_matches(docs, items).collect()}
    assert got == {(0, 7): True, (1, 7): False}
    assert benchmark_matches(docs.limit(0), items).count() == 0


def matches(spark, texts, questions):
    docs = frame(spark, [(i, text, "en", "s", "x", 1) for i, text in enumerate(texts)])
    items = spark.createDataFrame(list(enumerate(questions)), "item_id LONG, text STRING")
    return {(row.doc_id, row.item_id): row.same_values for row in benchmark_matches(docs, items).collect()}


def test_copies_are_found_beside_variants_and_in_repeating_templates(spark):
    # Made-up questions and documents for this test.
    primes = "the sequence 2, 3, 5, 7, 11, 13, 17, 19, 23, 29"
    variant = QUESTION.replace("12", "47").replace("Anna", "Bertha")
    longer = QUESTION.replace("and then", "and then after a long while")
    texts = [f"{QUESTION}. {variant}.", f"look at {primes} here", "a table: " + " ".join(str(i * i) for i in range(40)), longer]
    assert matches(spark, texts, [QUESTION, primes]) == {(0, 0): True, (1, 1): True, (3, 0): True}


def test_names_that_open_sentences_and_separated_numbers_are_slots(spark):
    # Made-up questions and documents for this test.
    tom = "Tom has 5 apples. Tom gives 2 apples to his sister. Tom then buys 7 pears. How many fruits does he have?"
    price = "A red house was sold for 1,000 coins, then for 3.5 times as much, and at last for 20 coins less"
    texts = [tom.replace("Tom", "Maria"), price.replace("1,000", "90").replace("3.5", "4"), price.replace("1,000", "1000")]
    assert matches(spark, texts, [tom, price]) == {(0, 0): False, (1, 1): False, (2, 1): True}


def test_templates_line_up_with_tokens(spark):
    odd = ["1,000.5,250 1,2345 a1.2b 3.x .5 2,3,5", "McDonald's Anna5 iPhone USA, USA The-End Ab.Cd", "5 kg 6 km2 7.5 miles", "Ä. Österreich x٫5 ½.2", "有1,000个Anna苹果 ภาษาไทย5.5"]
    rows = frame(spark, [row for row in documents()] + [(i, text, None, None, None, None) for i, text in enumerate(odd)])
    assert rows.where("text is not null").select(template(rows.text).alias("a"), tokens(rows.text).alias("b")).where("size(a) != size(b)").collect() == []


def test_short_questions_and_scripts_without_spaces_are_found(spark):
    # Made-up questions and documents for this test.
    capital, chinese, thai = "What is the capital of France?", "小明有12个苹果,他给了妹妹3个,还剩几个?", "เมืองหลวงของประเทศไทยคืออะไร"
    texts = [f"Quiz. {capital} Paris.", capital.replace("France", "Spain"), f"问题:{chinese}答案", chinese.replace("12", "15"), f"ถาม{thai}ตอบ", "小明有一本书"]
    assert matches(spark, texts, [capital, chinese, thai]) == {(0, 0): True, (2, 1): True, (3, 1): False, (4, 2): True}
