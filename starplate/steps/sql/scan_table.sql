SELECT * FROM chicago_inspections
