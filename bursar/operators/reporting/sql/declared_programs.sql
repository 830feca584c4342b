-- The programs in the order in which reports list them.
SELECT ['BS Data Science', 'BS Computer Science', 'BS Software Engineering', 'BS IT']
