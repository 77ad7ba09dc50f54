"""Column expressions: text cleaning (:mod:`.text`) and message signals (:mod:`.signals`)."""
