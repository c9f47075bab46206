SELECT * FROM exported
