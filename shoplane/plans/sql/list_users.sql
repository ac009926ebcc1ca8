-- Customer accounts without the password column.
SELECT UserId, Name, Surname, IdNumber, Gender, Email, PhoneNumber, FaceImage, Role, ConfirmedUser, DateOfBirth, HomeAddressID
FROM user_tb
