SELECT * FROM dues
