-- The streamed discipline change history equals the batch history over all landed rows.
{core_discipline_history}
