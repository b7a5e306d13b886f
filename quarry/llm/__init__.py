"""Operations on text corpora for language-model training data."""

from quarry.session import ship_by_value

ship_by_value(__name__)
