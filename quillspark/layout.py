"""Where each field sits on the site's pages.

A selector is a ``(tag, class)`` pair; a path of selectors means "the first
match of the next step anywhere below the previous match". The defaults are
the tag and class names of the news site the crawler reads. Pass another
``Layout`` to the extraction jobs for a site with other markup.
"""

from __future__ import annotations

from dataclasses import dataclass

Selector = tuple  # (tag or None, class or None)


@dataclass(frozen=True)
class Layout:
    # Listing page: the ready marker (any element with this class), the card
    # container, each author card and the link inside a card.
    listing_ready: Selector = (None, "portfolio-main")
    listing_container: Selector = ("div", "portfolio-main")
    listing_card: Selector = ("div", "author-single-follow-wrapper")
    listing_link: Selector = ("a", "followers-name")

    # Profile page header.
    profile_ready: Selector = (None, "author-article-title")
    followers: tuple = (("a", "followers"), ("i", None))
    picture: tuple = (("div", "about-author-image"), ("img", None))
    picture_attr: str = "src"
    short_bio: Selector = ("p", "profile-bio-truncate")
    # Expanded layout (the short biography holds a "more" link).
    expanded_since: Selector = ("div", "contributor-since")
    expanded_bio: Selector = ("div", "author-bio")
    expanded_company: Selector = ("div", "company")
    # Compact layout.
    compact_since: Selector = ("div", "about-member-since")
    compact_company: Selector = ("div", "about-company")

    # Article cards on a profile page.
    cards_container: Selector = ("div", "latest-articles-content")
    card: Selector = ("div", "author-single-article")
    card_title: Selector = ("div", "author-article-title")
    card_title_link: Selector = ("a", None)
    card_info: Selector = ("div", "author-article-info")
    card_date: Selector = ("span", None)

    # Story page.
    story_ready: Selector = (None, "sa-art")
    story_body: Selector = ("div", "sa-art")

    def ready_class(self, kind: str):
        """Class name whose presence marks a fully loaded page of ``kind``."""
        return {
            "listing": self.listing_ready[1],
            "profile": self.profile_ready[1],
            "story": self.story_ready[1],
        }.get(kind)


DEFAULT_LAYOUT = Layout()
