"""Parse price strings such as '£1,000 pcm' into amount, currency and rent frequency.

Parsing is deliberately naive so that new rows match the archive: '£1,000 pcm (£231 pw)' parsed as a
whole gives 1000231, and 'Offers over £500,000' gets the currency 'O'. ``vocabulary.amount`` handles these cases.
"""

from typing import NamedTuple

from rooftally.functions.text import is_blank, last_token, matches, substitute, token_at


class Price(NamedTuple):
    """Expressions for the three price columns of a listing."""

    price: str
    price_currency: str
    rent_freq: str


def _has_amount(text: str) -> str:
    """Check whether the text contains a digit and at most one dot."""
    return matches(text, r"\A(?=[^0-9]*+[0-9])[^.]*+\.?+[^.]*+\z")


def _build_price(
    text: str, amount_text: str, frequency: str, is_rent: str, readable: str
) -> Price:
    return Price(
        price=f"IF({readable}, CAST({substitute(amount_text, '[^0-9.]', '')} AS DOUBLE), NULL)",
        price_currency=f"IF({readable}, substring({text}, 1, 1), NULL)",
        rent_freq=f"IF({is_rent} AND {readable}, {frequency}, NULL)",
    )


def parse_price_from_text(text: str, is_rent: str) -> Price:
    """Parse the amount from all digits in the text, and the rent frequency from its last token."""
    return _build_price(
        text, text, last_token(text), is_rent, readable=_has_amount(text)
    )


def parse_price_from_tokens(text: str, is_rent: str) -> Price:
    """Parse a rent amount and frequency from the first two tokens, or a sale amount from all digits."""
    amount_text = f"IF({is_rent}, {token_at(text, 0)}, {text})"
    is_parseable = f"{_has_amount(amount_text)} AND NOT ({is_rent} AND isnull({token_at(text, 1)}))"
    return _build_price(text, amount_text, token_at(text, 1), is_rent, is_parseable)


def is_missing_rent_token(text: str, is_rent: str) -> str:
    """Check whether a rent lacks a token for ``parse_price_from_tokens``: blank, or an amount with no frequency."""
    is_amount_only = f"isnull({token_at(text, 1)}) AND {_has_amount(text)}"
    return f"({is_rent} AND ({is_blank(text)} OR {is_amount_only}))"
