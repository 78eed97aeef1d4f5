"""Column -> Column rules: white space, null words, emails, phones, numbers, dates and age bins."""
