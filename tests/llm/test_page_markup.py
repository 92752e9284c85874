"""Page texts behind markup that is valid but unusual."""

import pytest

from catprism.llm.html_text import main_text

# Made-up prose.
TEXT = "The river rose in spring, as it had every year. People moved their boats, and waited for the water to fall again."
NEXT = "In summer the fields were dry, and nobody spoke of the flood. The boats lay upside down, behind the barns."


@pytest.mark.parametrize("before", ["<svg class='i'/>", "<svg-icon />", "<svg-icon></svg-icon>", "<svg viewBox=\"0 0 1 1\"><title>x</title></svg>", "<video-player src='a>b'></video-player>", "<script src=a.js></script>", "<iframe src='x' />"])
def test_nothing_is_lost_behind_an_element(before):
    assert main_text(f"<body>{before}<article><p>{TEXT}</p></article></body>") == TEXT
    assert main_text(f"<body><article>{before}<p>{TEXT}</p>{before}<p>{NEXT}</p></article></body>") == f"{TEXT}\n{NEXT}"


@pytest.mark.parametrize("attribute", ["title=don't", "title = \"a > b\"", "title='a > b'", "title=\"no end", "data-x=a=b'c", "'", "data-id=comments"])
def test_quotes_open_values_only(attribute):
    assert main_text(f"<body><article><p {attribute}>{TEXT}</p><p>{NEXT}</p></article></body>") == f"{TEXT}\n{NEXT}"


@pytest.mark.parametrize("name", ["teaser", "header", "banner lead"])
def test_a_marked_first_paragraph_stays(name):
    assert main_text(f"<body><article><p class='{name}'>{TEXT}</p><p>{NEXT}</p></article></body>") == f"{TEXT}\n{NEXT}"


@pytest.mark.parametrize("mark", ["class='comment-list'", "id='comments-list'", "class='comment-body'", "class=\"comments__item\"", "class='cookie-banner'", "id=ad_slot"])
@pytest.mark.parametrize("tag", ["div", "section"])
def test_comments_and_notices_go_inside_and_outside_an_article(mark, tag):
    extra = f"<{tag} {mark}><p>{NEXT}</p></{tag}>"
    assert main_text(f"<body><article><p>{TEXT}</p>{extra}</article></body>") == TEXT
    assert main_text(f"<body>{extra}<article><h1>Head</h1><p>{TEXT}</p></article></body>") == f"Head\n{TEXT}"


@pytest.mark.parametrize("frame", ["<div class='layout with-sidebar'>{}</div>", "<article class='post category-social'>{}</article>", "<div class='comments-open'><article>{}</article></div>", "<form>{}</form>"])
def test_frames_stay(frame):
    assert main_text(f"<body>{frame.format(f'<h1>Head</h1><p>{TEXT}</p>')}</body>") == f"Head\n{TEXT}"
