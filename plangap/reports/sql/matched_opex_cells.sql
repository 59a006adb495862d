SELECT unit_id AS department_id, year, month, budget, actual
FROM planned JOIN booked USING (area, unit_id, year, month) WHERE area = 'OpEx'
