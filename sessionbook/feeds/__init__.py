"""Operations on raw feed rows: union, quarantine, compaction and deletion of trading days."""
