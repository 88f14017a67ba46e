"""The main text of pages whose markup leaves the decision to the text. All pages are made up for the tests."""

from __future__ import annotations

import pytest

from seqtab.llm.main_text import FEW_STOPS, LONG, MANY_STOPS, SHORT, _STOP_WORDS, _WORD, extract_main_text, main_text

MENU = "<div><a href=/a>Home</a> <a href=/b>News</a> <a href=/c>Sport</a></div>"
FOOTER = "<div><a href=/d>Contact</a> <a href=/e>Imprint</a></div>"
# Paragraphs with few stop words, as reports with many names and figures have them.
REPORTS = {
    "en": "Engineers finished the testing of seven offshore turbines near Aberdeen on Monday, reporting higher output than "
          "expected. Project manager Helen Clarke said that further trials would begin in March, once replacement gearboxes "
          "arrive from Denmark.",
    "de": "Ingenieure testeten am Montag sieben Windräder vor Rostock, deren Leistung trotz rauer See höher lag als erwartet. "
          "Projektleiterin Helene Krause kündigte weitere Versuche für März an, sobald neue Getriebe aus Dänemark "
          "eintreffen und Techniker verfügbar sind.",
    "fr": "Sept éoliennes installées près de Saint-Nazaire produisent davantage que prévu malgré une mer agitée, annoncent "
          "plusieurs ingénieurs. Hélène Garnier, cheffe de projet, prévoit d'autres essais en mars, après livraison de "
          "nouveaux réducteurs danois.",
    "es": "Ingenieros gallegos probaron ayer siete turbinas marinas cerca de Vigo, cuya producción superó las previsiones "
          "pese al fuerte oleaje. Elena Castro, jefa del proyecto, anunció nuevas pruebas para marzo, cuando lleguen "
          "engranajes daneses.",
}


def stop_share(text: str) -> float:
    words = _WORD.findall(text.lower())
    return sum(w in _STOP_WORDS for w in words) / len(words)


@pytest.mark.parametrize("lang", REPORTS)
def test_paragraphs_with_few_stop_words_are_kept_without_article_tags(lang):
    long = REPORTS[lang]
    assert len(long) >= LONG and FEW_STOPS <= stop_share(long) < MANY_STOPS
    assert main_text(f"{MENU}<div><p>{long}</p></div>{FOOTER}") == long
    middle = long[: long.index(".") + 1]
    assert SHORT <= len(middle) < LONG
    assert main_text(f"{MENU}<div><p>{long}</p><p>{middle}</p></div>{FOOTER}") == f"{long}\n{middle}"


def test_text_decides_inside_article_tags_too():
    text = REPORTS["en"]
    tags = "Tags: turbines, offshore energy, engineering, Aberdeen, gearboxes, Denmark, renewable power, maritime technology"
    assert len(tags) >= SHORT
    # Words without a sentence belong to the article they stand in, but not to one that they only follow.
    assert main_text(f"{MENU}<main><h1>Seven turbines</h1><p>{text}</p><p>{tags}</p></main>{FOOTER}") == f"Seven turbines\n{text}\n{tags}"
    assert main_text(f"<main><p>{text}</p></main><p>{tags}</p>{FOOTER}") == text


def test_articles_without_known_stop_words_are_kept_whole():
    text = "Инженеры завершили испытания семи морских турбин, сообщила руководитель проекта Елена Кравцова. " * 3
    page = f"{MENU}<article><header><h1>Семь турбин</h1></header><p>{text}</p><p>{text}</p><p>Конец.</p></article>{FOOTER}"
    assert main_text(page) == f"Семь турбин\n{text.strip()}\n{text.strip()}\nКонец."
    assert main_text("<article><p>Hello world</p></article>") == "Hello world"


@pytest.mark.parametrize("wrapper", ["div class='layout has-sidebar'", "div class=sidebar", "form id=aspnetForm method=post"])
def test_wrappers_do_not_hide_the_article(wrapper):
    text, name = REPORTS["en"], wrapper.split()[0]
    comments = f"<ol class='comment-list'><li><article><p>{REPORTS['de']}</p></article></li></ol>"
    page = f"<{wrapper}>{MENU}<article><h1>Seven turbines</h1><p>{text}</p>{comments}</article>{FOOTER}</{name}>"
    assert main_text(page) == f"Seven turbines\n{text}"


def test_side_elements_stay_out():
    text, other = REPORTS["en"], REPORTS["de"]
    sides = ["aside", "div class='site-footer dark'", "div id=comments", "div class='box sidebar-left'", "form", "div class=ad-slot-3"]
    for side in sides:
        page = f"<main><p>{text}</p><p>{text}</p></main><{side}><p>{other}</p></{side.split()[0]}>"
        assert main_text(page) == f"{text}\n{text}"
    assert main_text(f"<div><p>{text}</p><p>{text}</p></div><aside><article><p>{other}</p></article></aside>") == f"{text}\n{text}"


@pytest.mark.parametrize("tag", ["<svg class=icon />", "<svg/>", "<button>", "<select>", "<template>", "<button-group>", "</svg>"])
def test_text_after_an_element_without_end_tag_is_kept(tag):
    first, second = REPORTS["en"], REPORTS["es"]
    page = f"<article><p>{first}</p>{tag}<p>{second}</p><svg><title>Icon</title><text>Label</text></svg></article>"
    assert main_text(page) == f"{first}\n{second}"


def test_hidden_elements_do_not_split_a_line():
    page = ("<article><p>This is one<svg><g><svg/></g><p>x</p></svg> of the<button><div>Press</div></button> lines"
            "<script>if (a) '<p>'</script> in it.</p><style>p {}")
    assert main_text(page) == "This is one of the lines in it."


@pytest.mark.parametrize("start,end", [("<article class=social>", "</article>"), ("<main><div class='legal-text'>", "</div></main>"),
                                       ("<div class=widget>", "</div>")])
def test_names_that_would_empty_the_page_are_not_believed(start, end):
    text = REPORTS["en"]
    assert main_text(f"{MENU}{start}<p>{text}</p><p>{text}</p>{end}{FOOTER}") == f"{text}\n{text}"


def test_linked_and_bare_paragraphs_of_an_article_are_kept():
    text, linked = REPORTS["en"], "<a href=/r>The council's full report</a> was published today"
    bare = "Turbines, gearboxes, Aberdeen, Denmark, engineers, output, trials, Monday, March, Clarke"
    page = f"{MENU}<article><h1>Turbines</h1><p>{linked}</p><p>{bare}</p><p>{text}</p><p>{linked}</p></article>{FOOTER}"
    plain = "The council's full report was published today"
    assert main_text(page) == f"Turbines\n{plain}\n{bare}\n{text}\n{plain}"
    assert main_text(f"<article><h1>Turbines</h1><p>{bare}</p><p>{text}</p></article>") == f"Turbines\n{bare}\n{text}"


def test_empty_repeated_and_clashing_rows(spark):
    page = f"<article><p>{REPORTS['en']}</p></article>"
    rows = spark.createDataFrame([(1, "u", page, "x"), (1, "u", page, "x"), (None, None, None, None)], "page_id long, url string, html string, text string")
    found = [tuple(r) for r in extract_main_text(rows).collect()]
    assert found == [(1, "u", REPORTS["en"], len(REPORTS["en"]))] * 2 + [(None, None, "", 0)]
    assert extract_main_text(rows.limit(0)).count() == 0
